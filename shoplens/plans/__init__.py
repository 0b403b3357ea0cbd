"""Table-level jobs: read the shop's tables from a data folder, run the operators with
their standard parameters and return (or write) the result."""
