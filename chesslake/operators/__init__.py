"""DataFrame transformations that are independent of the lake's storage layout."""
