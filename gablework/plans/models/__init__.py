"""Models for price estimation, sale probability, recommendations and market segmentation."""
