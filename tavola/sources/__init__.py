"""Reading feeds, typing text rows and storing tables."""

from tavola.sources.feeds import Feeds, read_feed, SchemaMismatch
from tavola.sources.store import TableStore
from tavola.sources.text_rows import typed_from_text

__all__ = ["Feeds", "read_feed", "SchemaMismatch", "TableStore", "typed_from_text"]
