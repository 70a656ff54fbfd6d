"""Data sources and sinks: the web, crawl archives, the warehouse and databases."""
