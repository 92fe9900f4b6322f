"""The one image that represents a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.nesting import children_of


def primary_images(product_images: DataFrame) -> DataFrame:
    """One row per product with a primary image: ``product_id``, ``image`` =
    URL of its primary image with the lowest image id.  A product with several
    primary images still gets one row, so joins never multiply."""
    return (
        product_images.filter(F.col("is_primary"))
        .groupBy("product_id")
        .agg(F.min_by("image_url", "id").alias("image"))
    )


def with_primary_image(df: DataFrame, product_images: DataFrame, key: str = "id",
                       alias: str = "image", few: bool = False) -> DataFrame:
    """Add the primary image of each row's product.  ``few``: ``df`` holds few products, so
    only their images are read on."""
    if few:
        product_images = children_of(product_images, "product_id", df, key)
    img = primary_images(product_images).withColumnRenamed("image", alias)
    img = img.withColumnRenamed("product_id", "_img_pid")
    return df.join(img, df[key] == img["_img_pid"], "left").drop("_img_pid")
