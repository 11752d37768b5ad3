"""DataFrame-in, DataFrame-out dimensional-modelling operators."""
