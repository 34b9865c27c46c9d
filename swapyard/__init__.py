"""swapyard: bulk and streaming data jobs for a second-hand marketplace on Spark.

Listings (``ads``) belong to ``collections`` and are posted by ``users``; other users send
cash or swap ``offers`` and leave ``user_activities``. The library answers read requests a
DataFrame at a time (catalogues, listing cards, position-based browsing) and applies write
commands in bulk or as streams (validation, inserts, last-write-wins updates).
"""

__version__ = "0.1.0"
