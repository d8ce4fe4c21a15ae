"""Column expressions for unordered pairs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, pmod, xxhash64

from tiecast.defaults import NUM_SHARDS
from tiecast.schemas import PAIR

_DRAW_RESOLUTION = 2**40


def ordered_pair(
    first: str, second: str, aliases: Sequence[str] = PAIR
) -> list[Column]:
    """Return two non-null columns in canonical order, with the smaller value first."""
    return [
        least(first, second).alias(aliases[0]),
        greatest(first, second).alias(aliases[1]),
    ]


def group_pair_key(first: str = "group_a", second: str = "group_b") -> list[Column]:
    """Return `group_lo` and `group_hi`, the order-independent key for a pair of groups."""
    return ordered_pair(first, second, ("group_lo", "group_hi"))


def explode_endpoints(select_template: str) -> Column:
    """Explode each pair into two rows, one per endpoint, in a single scan.

    `select_template` is a select list where `{0}` is the current endpoint and `{1}` the other,
    for example `"node_{0} AS node, node_{1} AS neighbor"`.
    """
    structs = ", ".join(
        f"struct({select_template.format(*suffixes)})" for suffixes in ("ab", "ba")
    )
    return expr(f"inline(array({structs}))")


def shard_of_pair(num_shards: int = NUM_SHARDS) -> Column:
    """Return a pair's non-negative shard id: its smaller node id modulo the shard count."""
    return pmod("node_a", lit(num_shards)).cast("int")


def pair_uniform_hash(seed: int) -> Column:
    """Hash the pair and the seed to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed), *PAIR), lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION
