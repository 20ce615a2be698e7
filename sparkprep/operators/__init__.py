"""DataFrame operators. Each takes its input as the first argument, so it also works with `DataFrame.transform`."""
