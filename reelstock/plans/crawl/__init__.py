"""Jobs that run, audit and analyse product crawls."""
