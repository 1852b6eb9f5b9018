"""DataFrame-to-DataFrame operators: price reports, history, offer filters, audit, telemetry,
the search calendar, the BUY/WAIT model, and the payload normalisers."""
