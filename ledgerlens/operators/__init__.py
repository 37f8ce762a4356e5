"""Building-block operators: filters, aggregates, windows, rankings and distributions."""
