"""Match waiting riders to available drivers, in independent or consecutive batches."""
