"""Structured Streaming versions of the refresh jobs.

``order_book`` merges landed order pages into the raw store and book,
``sales_buckets`` keeps hour, day and week totals current from the book's
change log, and ``stock_view`` applies complete stock snapshots.
"""
