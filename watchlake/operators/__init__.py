"""Generic DataFrame operators that tolerate heavy key skew and have no channel-specific logic."""
