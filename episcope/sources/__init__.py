"""Sources and sinks: declared feed schemas, readers and versioned writers."""

from .feeds import Feeds, read_csv_feed, read_feed
from .schemas import FEEDS

__all__ = ["FEEDS", "Feeds", "read_feed", "read_csv_feed"]
