"""DataFrame operators: cleaning, aggregates, encoders, profiling, labelling, training, scoring."""
