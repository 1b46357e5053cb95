"""marquee: Spark jobs for a film and television catalogue.

The catalogue arrives as eight raw dumps (titles, ratings, episodes, localised
titles, crew, principal credits, people and a country lookup) whose fields are
raw text.  ``marquee`` turns them into typed DataFrames, profiles their quality,
answers questions about rankings, genres, regions, seasons, careers,
collaborations and credit coverage, and exports results as CSV.  Every analysis
is a lazy function from a :class:`~marquee.catalog.Catalog` to a DataFrame, so
Catalyst sees the whole plan from scan to result.
"""

from marquee.catalog import Catalog, load_catalog_tables

__all__ = ["Catalog", "load_catalog_tables"]
