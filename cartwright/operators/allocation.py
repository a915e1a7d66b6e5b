"""First come, first served stock allocation for all-or-nothing requests.

The result matches processing the requests sequentially. A running sum alone is not enough, since
a refused request leaves its stock available to later ones. Three optimizations reduce the work:

1. Claims on a product with enough stock for all its pending claims cannot cause a refusal and are
   dropped.
2. Products not linked by pending requests are independent. Claims are counted per connected
   component of products, and small components are replayed in parallel, each in request order.
3. In a larger component, a parallel pass decides every request whose outcome is certain: it is
   refused if a claim exceeds the remaining stock, and accepted if its claims would fit even if all
   earlier pending requests were accepted too. The rest splits into smaller components.

A parallel pass cannot shorten a chain in which each request depends on the previous one. While
passes make little progress, they alternate with replaying a bounded window of each large
component's earliest claims.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.components import connected_components
from cartwright.operators.frames import spread, union_all
from cartwright.operators.running import sum_before, with_running_aggregates
from cartwright.sources.scratch import materialize

REPLAY_LIMIT = 20_000
"""Pending claims per component to replay at once. Larger components go through parallel passes."""

MAX_WINDOW_GROWTH = 32

CLAIM_COLUMNS = ("request_id", "product_id", "quantity", "stock")

_REQUESTS_PER_CHUNK = 100_000


def refused_requests(claims: DataFrame, replay_limit: int | None = None) -> DataFrame:
    """Return the ``request_id`` of each request refused for insufficient stock.

    ``claims`` has one row per ``request_id`` and ``product_id``, with a positive ``quantity`` and
    the product's opening ``stock``. Lower request ids are served first.
    """
    undecided = F.lit(None).cast("boolean").alias("accepted")
    pending_claims = _get_contested_claims(claims.select(*CLAIM_COLUMNS, undecided))
    replay_limit = replay_limit or REPLAY_LIMIT
    labeled_claims = _with_components(pending_claims)
    decisions = []
    window_size = replay_limit
    stalled = False
    while True:
        oversized = (
            labeled_claims.groupBy("component")
            .count()
            .filter(F.col("count") > window_size)
        )
        num_oversized, num_large_claims = oversized.agg(
            F.count("*"), F.sum("count")
        ).first()
        if not num_oversized:
            decisions.append(_decide_by_replay(labeled_claims))
            break
        oversized = materialize(oversized)
        large_claims = materialize(
            labeled_claims.join(oversized, "component", "left_semi")
        )
        if num_large_claims < pending_claims.count():
            decisions.append(
                _decide_by_replay(
                    labeled_claims.join(oversized, "component", "left_anti")
                )
            )
        if stalled:
            decisions.append(
                _decide_by_replay(_get_earliest_claims(large_claims, window_size))
            )
            window_size = min(2 * window_size, MAX_WINDOW_GROWTH * replay_limit)
        else:
            decisions.append(_decide_by_bounds(large_claims))
        pending_claims = _get_contested_claims(
            large_claims.join(decisions[-1], "request_id", "left")
        )
        made_progress = (
            not stalled
            and num_large_claims - pending_claims.count() >= num_oversized * window_size
        )
        # Existing components stay valid, so recompute them only after a pass removes enough claims.
        labeled_claims = (
            _with_components(pending_claims) if made_progress else pending_claims
        )
        stalled = not stalled and not made_progress
    return union_all(decisions).filter(~F.col("accepted")).select("request_id")


def _get_contested_claims(claims: DataFrame) -> DataFrame:
    """Return the pending claims on oversubscribed products, with the remaining stock.

    Accepted requests are deducted from stock even if an earlier request is still pending. This is
    safe because the later request was accepted only if there is enough stock for both.
    """
    is_pending = F.col("accepted").isNull()
    allocated = F.sum(F.when(F.col("accepted"), F.col("quantity")).otherwise(0))
    demand = F.sum(F.when(is_pending, F.col("quantity")))
    oversubscribed = (
        claims.groupBy("product_id")
        .agg((F.max("stock") - allocated).alias("stock"), demand.alias("demand"))
        .filter(F.col("demand") > F.col("stock"))
    )
    # Materialize first: Spark splits a skewed product only in a join of two plain inputs.
    contested = (
        claims.filter(is_pending)
        .drop("stock")
        .join(materialize(oversubscribed), "product_id")
    )
    return materialize(contested.drop("accepted", "demand"))


def _with_components(claims: DataFrame) -> DataFrame:
    """Add ``component``: the smallest product id connected to the claim's product by requests."""
    component_ids = connected_components(_build_product_edges(claims)).toDF(
        "product_id", "least"
    )
    if component_ids.isEmpty():
        # Spark would eliminate the join only after its shuffle, leaving a skewed product unsplit.
        return claims.withColumn("component", F.col("product_id"))
    component = F.coalesce("least", "product_id").alias("component")
    return materialize(
        claims.join(component_ids, "product_id", "left").select(
            *CLAIM_COLUMNS, component
        )
    )


def _build_product_edges(claims: DataFrame) -> DataFrame:
    """Build edges between each request's products, merged into stars by a task-local union-find.

    This leaves at most one edge per product and chunk of requests, so connected components
    converges in few iterations.
    """

    def build_star_edges(baskets: list[list]) -> dict[str, list]:
        parents = {product: product for basket in baskets for product in basket}

        def find_root(product):
            while parents[product] != product:
                parents[product] = product = parents[parents[product]]
            return product

        for basket in baskets:
            roots = set(map(find_root, basket))
            parents.update(dict.fromkeys(roots, min(roots)))
        return {"product": list(parents), "root": list(map(find_root, parents))}

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        baskets = (
            [product for _, product in basket]
            for _, basket in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(baskets, _REQUESTS_PER_CHUNK)):
            yield pa.record_batch(build_star_edges(chunk))

    id_type = dict(claims.dtypes)["product_id"]
    by_request = claims.select("request_id", "product_id").repartition("request_id")
    return by_request.sortWithinPartitions("request_id").mapInArrow(
        build_partition_edges, f"product {id_type}, root {id_type}"
    )


def _decide_by_bounds(claims: DataFrame) -> DataFrame:
    refused = (
        claims.filter(F.col("quantity") > F.col("stock"))
        .select("request_id")
        .distinct()
    )
    candidates = materialize(claims.join(refused, "request_id", "left_anti"))
    prior_demand = sum_before(F.col("quantity"))
    cumulative = with_running_aggregates(
        candidates, ["product_id"], ["request_id"], ahead=prior_demand
    )
    fits_stock = F.col("ahead") + F.col("quantity") <= F.col("stock")
    accepted = (
        cumulative.groupBy("request_id")
        .agg(F.bool_and(fits_stock).alias("accepted"))
        .filter("accepted")
    )
    return materialize(
        accepted.unionByName(refused.withColumn("accepted", F.lit(False)))
    )


def _get_earliest_claims(claims: DataFrame, limit: int) -> DataFrame:
    """Return each component's first ``limit`` claims, extended to complete the last request."""
    order = ["request_id", "product_id"]
    numbered = with_running_aggregates(
        claims, ["component"], order, ahead=sum_before(F.lit(1))
    )
    earliest = numbered.filter(F.col("ahead") < limit).groupBy("component")
    cutoffs = materialize(earliest.agg(F.max("request_id").alias("last_request")))
    return claims.join(cutoffs, "component").filter(
        F.col("request_id") <= F.col("last_request")
    )


def _decide_by_replay(claims: DataFrame) -> DataFrame:
    """Replay components of known, bounded size in parallel, each in request order."""

    def decide_requests(rows: Iterator[tuple]) -> Iterator[dict]:
        for _, component in groupby(rows, itemgetter(0)):
            remaining_stock = {}
            for request_id, basket in groupby(component, itemgetter(1)):
                stock_after = {
                    product: remaining_stock.get(product, stock) - quantity
                    for _, _, product, quantity, stock in basket
                }
                if accepted := min(stock_after.values()) >= 0:
                    remaining_stock.update(stock_after)
                yield {"request_id": request_id, "accepted": accepted}

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decisions = decide_requests(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(decisions, _REQUESTS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk)

    by_component = spread(claims.select("component", *CLAIM_COLUMNS), "component")
    sorted_claims = by_component.sortWithinPartitions("component", "request_id")
    return materialize(
        sorted_claims.mapInArrow(
            replay_partition, "request_id bigint, accepted boolean"
        )
    )
