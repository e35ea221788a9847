"""Jobs that process the ticker-listing vendor's responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import quality
from marketbars.session import cached, resolve_output_dir
from marketbars.sources import listings
from marketbars.sources.inputs import Source, read_documents, read_prices
from marketbars.sources.tables import FolderTable


def listing_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the records of each valid listing using its own header, with all fields as strings."""
    return listings.records(_read_listing_responses(spark, source))


def symbol_universe(
    spark: SparkSession,
    source: Source,
    fallback: Sequence[str] = listings.FALLBACK_SYMBOLS,
) -> DataFrame:
    """Return each listing's sorted symbols, or the `fallback` symbols if the listing is invalid."""
    return listings.extract_symbol_lists(
        _read_listing_responses(spark, source), fallback
    )


def listing_master(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge all listings into one table with the latest record for each symbol.

    Writes `symbols`, and reports invalid responses in `unusable_listings`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    with cached(_read_listing_responses(spark, source)) as responses_df:
        FolderTable(f"{output_dir}/unusable_listings").replace(
            listings.get_invalid_responses(responses_df)
        )
        latest_df = listings.get_latest_records(listings.records(responses_df))
        return FolderTable(f"{output_dir}/symbols").replace(latest_df)


def listing_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile listings with prices, labelling symbols current, stale, never stored or unlisted."""
    return quality.compute_listing_coverage(
        listing_scan(spark, source), read_prices(spark, source)
    )


def _read_listing_responses(spark: SparkSession, source: Source) -> DataFrame:
    return listings.validate(read_documents(spark, source, "listing_responses"))
