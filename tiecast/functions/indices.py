"""Similarity indices for node pairs, computed from degrees and common neighbours."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log, nullif, sqrt, try_divide

from tiecast.functions.numeric import integer_divide


def adamic_adar_term(neighbor_degree: Column | str) -> Column:
    """Return one common neighbour's term of the Adamic-Adar (2003) index; null for degree 1."""
    return try_divide(lit(1.0), log(neighbor_degree))


def preferential_attachment(degree_a: Column, degree_b: Column) -> Column:
    """Return the product of the two degrees."""
    return degree_a * degree_b


def jaccard(n_common: Column, degree_a: Column, degree_b: Column) -> Column:
    """Return the Jaccard similarity, or null if duplicate edges make the denominator 0."""
    return try_divide(n_common, degree_a + degree_b - n_common)


def cosine(n_common: Column, degree_a: Column, degree_b: Column) -> Column:
    """Return the common neighbour count divided by the geometric mean of the degrees."""
    return n_common / sqrt(degree_a.cast("double") * degree_b)


def degree_weighted_adamic_adar(
    adamic_adar: Column,
    degree_a: Column,
    degree_b: Column,
    integer_division: bool = True,
) -> Column:
    """Return the Adamic-Adar index multiplied by the mean reciprocal degree.

    The link model computes reciprocals with integer division, so only degree-1 nodes contribute.
    """
    if integer_division:
        return (
            adamic_adar
            * ((degree_a == 1).cast("int") + (degree_b == 1).cast("int"))
            / 2
        )
    return adamic_adar * (1 / degree_a + 1 / degree_b) / 2


def group_link_odds(
    n_links: Column, n_possible: Column, integer_division: bool = False
) -> Column:
    """Return the ratio of existing to missing links between two groups; null if none is missing."""
    n_missing = nullif(n_possible - n_links, lit(0))
    return (
        integer_divide(n_links, n_missing) if integer_division else n_links / n_missing
    )
