"""Lookups for product category codes and their English translations."""

from pyspark.sql import DataFrame

from stallbook.columns import CATEGORY, CATEGORY_ENGLISH
from stallbook.functions.names import category_display_name


def products_with_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each product with its category, translation and display name for sales reports."""
    return products.join(translations, CATEGORY, "left").select(
        "product_id",
        CATEGORY,
        CATEGORY_ENGLISH,
        category_display_name().alias("display_name"),
    )


def with_category(
    df: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Add the product category code and its translation, null if unknown.

    The lookups are joined sequentially because Spark has size estimates for each table but not
    for their join. This lets it decide at planning time whether ``df`` needs a shuffle.
    """
    return with_translation(with_category_code(df, products), translations)


def with_category_code(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category code, null if unknown."""
    return df.join(products.select("product_id", CATEGORY), "product_id", "left")


def with_translation(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category name, null if unknown."""
    return df.join(translations, CATEGORY, "left")
