"""DataFrame-to-DataFrame operators: listings, cards, browsing, validation and writes."""
