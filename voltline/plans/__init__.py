"""The served views and pipelines, as DataFrame-to-DataFrame functions."""
