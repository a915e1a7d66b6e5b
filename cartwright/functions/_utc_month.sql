-- The first day of an instant's month.
date_trunc('month', make_timestamp(epoch_us($value)))::DATE
