"""Analytics on the stored catalogue, its history and crawl health."""
