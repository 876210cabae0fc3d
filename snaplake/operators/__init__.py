"""DataFrame-to-DataFrame operators: cleaning, star schema, models, history, quality, ledger."""
