"""Data quality checks on deliveries and the star schema: rejections, loss, duplicates and skew."""
