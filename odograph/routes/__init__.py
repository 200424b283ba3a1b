"""Route analysis: similar, repeated and frequent routes, and the network derived from them."""
