"""Lazy DataFrame operators: cleaning, LRFM, scoring, training, history, reports, campaigns."""
