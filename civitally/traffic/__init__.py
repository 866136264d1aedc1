"""Road traffic analysis: from raw messages to zone statistics, routes and forecasts."""
