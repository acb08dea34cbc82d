"""DataFrame transformations for comparing and syncing tables. None writes to a destination."""
