"""DataFrame-to-DataFrame operators of the study (history, modelling, segments, models)."""
