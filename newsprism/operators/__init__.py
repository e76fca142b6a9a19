"""Building blocks over DataFrames: links, seeds, crawl, robots, extraction, fetch log, corpus, features, classifier."""
