"""Readers and writers of the tables the jobs work on."""

from ciwatch.sources.results import ResultTables, read_relation, RESULT_SCHEMAS
from ciwatch.sources.config import watchlist_entries, recipient_lists, read_watchlist, read_recipients

__all__ = [
    "ResultTables", "read_relation", "RESULT_SCHEMAS",
    "watchlist_entries", "recipient_lists", "read_watchlist", "read_recipients",
]
