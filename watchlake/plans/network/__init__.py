"""Analysis of the client-channel graph defined by watchlists."""
