"""Composed jobs: the staged segmentation run and the runnable jobs over a data folder."""
