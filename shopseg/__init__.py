"""Shopper segmentation on Spark.

From retail receipt lines, score every loyalty member at every store on discount
seeking, premium taste and pleasure buying, give at most one of five labels (smart,
finest, bargain, quick, pleasure) and report label shares for a dashboard.
"""

__version__ = "0.1.0"
