"""Ad hoc Spark SQL queries and edits that have no dedicated job."""
