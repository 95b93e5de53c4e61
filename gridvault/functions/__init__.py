"""Column expressions shared by the loads: hash keys, hash diffs and date/time keys."""

from gridvault.functions.hashing import NULL_MARK, hash_diff, hash_key, hash_text, link_key
from gridvault.functions.timekeys import date_key, minute_floor, minute_of_day, month_start, ts_text

__all__ = ["NULL_MARK", "hash_diff", "hash_key", "hash_text", "link_key",
           "date_key", "minute_floor", "minute_of_day", "month_start", "ts_text"]
