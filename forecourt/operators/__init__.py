"""DataFrame transformations that turn captured ad pages into dashboard rows."""
