"""DataFrame -> DataFrame operators, one module per part of the shop."""
