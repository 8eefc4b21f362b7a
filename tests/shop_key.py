"""The signing key of the shop's test tables."""

TEST_KEY = "synthetic-hs256-key-A1"
