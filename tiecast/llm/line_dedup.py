"""Near-duplicate line removal using an exact set-similarity join.

The words of each distinct line are sorted by ascending frequency. Two lines can only be similar if
they share one of their rarest words (prefix filter), if enough words follow it in both (positional
filter), and if their sizes are close (length filter); see Xiao et al., 2008. Frequent words are
joined on in pairs; see `prefix_keys`. Candidates are verified against their full word sets, with
words represented as 64-bit hashes. Everything is a DataFrame operation.

One earlier match is enough to remove a line, so each line is first compared with a few likely
candidates and marked as resolved (the `settled` column) if one matches. Only unresolved lines are on
the probe side of the join; resolved lines are only indexed. This avoids generating every pair in a
large cluster of near-duplicates. On a hot key, a line is only joined with lines whose sizes pass the
length and positional filters, in tiles of bounded size.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    mode,
    pmod,
    posexplode,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from tiecast.llm.documents import select_id_and_text, join_by_row, with_row_key
from tiecast.llm.lookup import BloomFilter, build_dense_array
from tiecast.llm.prefix_keys import (
    FREQUENCY_BIN_SHIFT,
    FREQUENCY_BINS_PER_DOUBLING,
    MAX_SETS_PER_KEY,
    RARE_TOKEN_THRESHOLD,
    key_of,
    pair_codes_sql,
    position_of,
    min_match_size_sql,
)
from tiecast.operators.joins import tiled_join
from tiecast.operators.lanes import Lanes
from tiecast.operators.ordering import top_k
from tiecast.session import setting, eager_shuffle_cleanup
from tiecast.sources.scratch import Snapshot, materialize

# ASCII whitespace other than space and line feed.
_OTHER_WHITESPACE = "\t\v\f\r"
_WORD_SET_SQL = (
    "array_except(transform(split(line, ' '), w -> xxhash64(w)), array(xxhash64('')))"
)

_POSITION_COLUMNS = ("doc_id", "line_no")
_EARLIER_POSITION_COLUMNS = ("earlier_id", "earlier_no")
_SUMMARY_COLUMNS = (*_POSITION_COLUMNS, "size", "all_bits", "odd_bits")
_ENTRY_COLUMNS = (*_SUMMARY_COLUMNS, "settled", "rest", "key")

# At its default capacity, the hash aggregate's first-level fast map fits only a few of the slots.
_FAST_MAP_BITS_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

_MIN_FREQUENCY_SLOTS = 2**16
_MAX_FREQUENCY_SLOTS = 2**23
_FILES_PER_COUNTING_TASK = 8
_BANDS_PER_DOUBLING = 16
_TILE_SIZE = 256
_KIN_FIRSTS = 8
_LARGE_CELL_SIZE = 32
_MAX_LIKELY_MATCHES = 24
_MAX_VERIFIED_MATCHES = 2
_BITMAP_BITS = 128
_MAX_SIZE_FOR_64_BITS = 96
_UNROLL_LIMIT = 32

# For lines `x` and `y`: whether `y` comes first, and a lower bound on their symmetric difference.
_Y_PRECEDES_X = "(y.doc_id < x.doc_id OR y.doc_id = x.doc_id AND y.line_no < x.line_no)"
_ODD_BITS_XOR = "coalesce(x.odd_bits ^ y.odd_bits, 0L)"
_BITMAP_DISTANCE = f"(bit_count(x.all_bits ^ y.all_bits ^ {_ODD_BITS_XOR}) + bit_count({_ODD_BITS_XOR}))"

# Blocks predicate pushdown: Spark pushes no filter below one that references the partition ID.
_OPTIMIZER_BARRIER = "spark_partition_id() >= 0"


def remove_similar_lines(
    docs: DataFrame, min_percent: int = 80, passes: int = 3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line.

    Returns one row per row of `docs`, with `doc_id`, the remaining `text`, `n_lines`, `n_removed`
    and the `carry` columns.

    Lines are split on line feeds and words on ASCII whitespace, without normalization. A line is
    removed if the Jaccard similarity between its word set and that of any earlier input line,
    ordered by `doc_id` and then line number, is at least `min_percent`. The join runs in `passes`
    over disjoint subsets of the join keys, which reduces peak disk usage without changing the result.

    Blank lines are kept but not counted, and null text is treated as empty. Rows with a null ID
    cannot be ordered and are left unchanged. Identical rows count as one document and get identical
    results; distinct rows that share an ID are ordered by line number. Other columns are dropped
    unless listed in `carry`, and empty input gives empty output. Each text is split and reassembled
    as a whole, using memory linear in its length.
    """
    if conflicting_columns := {"doc_id", "text", "n_lines", "n_removed"} & set(carry):
        raise ValueError(
            f"{sorted(conflicting_columns)} are columns of the result and cannot be carried"
        )
    carry_aliases = {f"carried_{i}": f"`{name}`" for i, name in enumerate(carry)}
    alias_exprs = (f"{name} AS {alias}" for alias, name in carry_aliases.items())
    texts = with_row_key(select_id_and_text(docs, *alias_exprs))
    with eager_shuffle_cleanup(docs.sparkSession):
        lines = materialize(_get_first_occurrences(texts))
        near_duplicates = _LineSimilarityJoin(lines, min_percent).later_matches(passes)
    retained_lines = (
        lines.select(*_POSITION_COLUMNS, "row_key")
        .unionByName(
            near_duplicates.withColumnRenamed("line_no", "going"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "row_key")
        .agg(
            array_except(collect_list("line_no"), collect_list("going")).alias(
                "staying"
            )
        )
    )
    is_blank = r"ascii(lines[i]) <= 32 AND lines[i] NOT RLIKE r'[^\x20\x09-\x0D]'"
    blank_indices = f"filter(sequence(0, size(lines) - 1), i -> {is_blank})"
    remaining_text = (
        r"array_join(transform(sort_array(blank || staying), i -> lines[i]), '\n')"
    )
    result_fields = f"""if(doc_id IS NULL, text, {remaining_text}) AS text, n_lines,
        if(doc_id IS NULL, 0L, n_lines - size(staying)) AS n_removed"""
    restore_exprs = (f"{alias} AS {name}" for alias, name in carry_aliases.items())
    return (
        join_by_row(texts, retained_lines, "left")
        .withColumn("lines", split("text", "\n"))
        .withColumns(
            {"blank": expr(blank_indices), "staying": expr("ifnull(staying, array())")}
        )
        .withColumn("n_lines", expr("bigint(size(lines) - size(blank))"))
        # A generator stops Spark from inlining these expressions into downstream filters.
        .selectExpr(
            "doc_id", f"inline_outer(array(struct({result_fields})))", *restore_exprs
        )
    )


def _get_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each non-blank `line`, with whitespace converted to spaces."""
    has_other_whitespace = reduce(
        or_, (col("text").contains(char) for char in _OTHER_WHITESPACE)
    )
    replaced_text = regexp_replace("text", f"[{_OTHER_WHITESPACE}]", " ")
    normalized_text = when(has_other_whitespace, replaced_text).otherwise(col("text"))
    return (
        texts.filter("doc_id IS NOT NULL")
        .select(
            "doc_id",
            "row_key",
            posexplode(split(normalized_text, "\n")).alias("line_no", "line"),
        )
        .filter("trim(line) <> ''")
        .groupBy("line")
        .agg(F.min(struct(*_POSITION_COLUMNS, "row_key")).alias("first"))
        .select("first.*", "line")
    )


def _compute_log_frequencies(lines: DataFrame, n_slots: int) -> DataFrame:
    """Return the log-scaled word frequency of each hash slot as a single array.

    The filters are exact for any fixed word order, so slot collisions are harmless. Each task's
    partial aggregate is also bounded, so reading several files per task reduces shuffle volume.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    counts = (
        lines.coalesce(
            max(parallelism, len(lines.inputFiles()) // _FILES_PER_COUNTING_TASK)
        )
        .selectExpr("explode_outer(split(line, ' ')) AS word")
        .groupBy(expr(f"xxhash64(word) & {n_slots - 1} AS slot"))
        .count()
    )
    frequency_bin = f"int(least({FREQUENCY_BINS_PER_DOUBLING} * log2(count), 127))"
    frequency_bins = build_dense_array(
        counts.selectExpr("slot", f"{frequency_bin} AS value"), n_slots
    )
    with setting(lines.sparkSession, _FAST_MAP_BITS_KEY, "20"):
        return materialize(frequency_bins.selectExpr("cast(cells AS array<tinyint>)"))


def _min_overlap_sql(size: str) -> str:
    """Build SQL for the required prefix overlap.

    Lines too long for the bitmap use longer prefixes and must share several prefix words.
    """
    return f"(1 + {size} div {_BITMAP_BITS})"


def _max_overlap_sql(size: str, suffix_size: str) -> str:
    """Build SQL for the maximum overlap with a line matched on a key with this `suffix_size`."""
    return f"least({size}, {suffix_size} + {_min_overlap_sql(size)} - 1)"


def _size_band_sql(size: str) -> str:
    return f"int({_BANDS_PER_DOUBLING} * log2({size}))"


def _token_bitmap_sql(indices: range) -> str:
    """Build unrolled SQL for the bitmap of the `tokens` at `indices`.

    Spark generates code for the unrolled expression, whereas a lambda would be interpreted.
    """
    if mid := len(indices) // 2:
        return (
            f"({_token_bitmap_sql(indices[:mid])} ^ {_token_bitmap_sql(indices[mid:])})"
        )
    return f"coalesce(shiftleft(1L, int(get(tokens, {indices[0]}) & 63)), 0L)"


def _line_id_prefilter(positions: DataFrame) -> Column:
    """Return a Bloom filter predicate for the lines at `positions`, with few false positives."""
    return BloomFilter(positions, "xxhash64(doc_id, line_no)").passes()


def _with_resolved_flag(signatures: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add the `settled` flag to each line, joining only the rows that pass the Bloom filter."""
    maybe_resolved = _line_id_prefilter(resolved)
    flags = resolved.withColumn("settled", lit(True))
    joined = materialize(
        signatures.filter(maybe_resolved).join(flags, resolved.columns, "left")
    )
    return (
        signatures.filter(~maybe_resolved)
        .unionByName(joined, allowMissingColumns=True)
        .fillna(False)
    )


def _update_entry_flags(entries: DataFrame, newly_resolved: DataFrame) -> DataFrame:
    """Set `settled` for the lines in `newly_resolved` and add the `usual` flag to each entry.

    The `usual` entries of a key share its most common previous key, so their lines are already
    compared on that key.
    """
    flags = newly_resolved.selectExpr(*_POSITION_COLUMNS, "row_key", "true AS found")
    most_common_previous = entries.groupBy("key").agg(
        mode("previous").alias("commonest")
    )
    usual_expr = f"ifnull(previous = commonest, false) AND {_min_overlap_sql('size')} = 1 AS usual"
    return materialize(
        entries.join(most_common_previous, "key")
        .join(flags, [*_POSITION_COLUMNS, "row_key"], "left")
        .withColumn("settled", coalesce("found", "settled"))
        .selectExpr(*_ENTRY_COLUMNS, usual_expr)
    )


def _build_index_entries(signatures: DataFrame) -> DataFrame:
    """Return one row per line and join `key`, with the number of tokens from that key on as `rest`.

    Token-pair entries also get the `previous` pair's key, if that pair's `rest` is no smaller.
    """
    codes = signatures.selectExpr("*", "posexplode(prefix || pairs) AS (index, code)")
    position = position_of("code")
    previous_code = "get(pairs, index - size(prefix) - 1)"
    return codes.filter(f"code < {RARE_TOKEN_THRESHOLD}").selectExpr(
        *_SUMMARY_COLUMNS,
        "row_key",
        "settled",
        f"size - if(code < 0, {position}, index) AS rest",
        f"{key_of('code')} AS key",
        f"if({position_of(previous_code)} <= {position}, {key_of(previous_code)}, NULL) AS previous",
    )


def _find_hot_keys(signatures: DataFrame) -> DataFrame:
    """Return the keys that are too skewed for a plain join. Rare tokens are never hot keys."""
    keys = signatures.selectExpr("explode(pairs) AS code").selectExpr(
        f"{key_of('code')} AS key"
    )
    return keys.groupBy("key").count().filter(f"count > {MAX_SETS_PER_KEY}")


def _first_lines_per_salt(lines: DataFrame, n_salts: int) -> DataFrame:
    """Return the first line per blocking key (`kin`) and salt; salting spreads out large blocks."""
    salted = lines.withColumn("lot", pmod(xxhash64(*_POSITION_COLUMNS), lit(n_salts)))
    return top_k(salted, ["kin", "lot"], _POSITION_COLUMNS, 1).drop("lot", "rank")


class _LineSimilarityJoin:
    """Similarity self-join of distinct `lines` with a Jaccard threshold of `percent`."""

    def __init__(self, lines: DataFrame, percent: int):
        self._lines, self._percent = lines, percent

    def later_matches(self, passes: int) -> DataFrame:
        """Return the position and `row_key` of every line that is similar to an earlier one."""
        signatures = Snapshot(self._signatures(), plain=True)
        resolved = self._verified(self._likely_pairs(signatures.rows))
        entries, candidate_dfs = (
            _build_index_entries(_with_resolved_flag(signatures.rows, resolved)),
            [],
        )
        hot_keys = materialize(_find_hot_keys(signatures.rows))
        if not hot_keys.isEmpty():
            is_hot = BloomFilter(hot_keys, "key").passes()
            entries, hot_entries = entries.filter(~is_hot), materialize(
                entries.filter(is_hot)
            )
            newly_resolved = self._verified(self._likely_crowded_pairs(hot_entries))
            candidate_dfs.append(
                materialize(
                    self._crowded_pairs(
                        _update_entry_flags(hot_entries, newly_resolved)
                    )
                )
            )
            resolved = resolved.union(newly_resolved)
        for shard in (entries.filter(f"key % {passes} = {i}") for i in range(passes)):
            candidate_dfs.append(materialize(self._sparse_pairs(shard)))
        signatures.release()
        candidates = (
            reduce(DataFrame.union, candidate_dfs)
            .groupBy(*_POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS)
            .agg(expr("sum(shared) >= min(needed) AS enough"))
            .filter("enough")
        )
        return resolved.union(self._verified(candidates))

    def _signatures(self) -> DataFrame:
        """Compute each line's `size`, token `prefix`, blocking key `kin`, `pairs` and bitmap.

        A token is a word hash with its frequency bin in the high bits, so rare tokens sort first.
        The blocking key hashes the tokens at the end of the prefix. Each token flips one bit of the
        bitmap, so the Hamming distance of two bitmaps is a lower bound on the symmetric difference
        of the sets. `all_bits` is the XOR of the bitmap's two halves, which is enough to distinguish
        short lines. Only long lines need a second pass over their tokens, for the `odd_bits` half.
        """
        target_slots = 1 << (self._lines.count() // 2).bit_length()
        n_slots = min(max(target_slots, _MIN_FREQUENCY_SLOTS), _MAX_FREQUENCY_SLOTS)
        frequency_bin = f"bigint(grades[h & {n_slots - 1}])"
        token = f"coalesce(shiftleft({frequency_bin}, {FREQUENCY_BIN_SHIFT}) | shiftrightunsigned(h, 8), 0L)"
        flip_bit = "bits ^ shiftleft(1L, int(t & 63))"
        tail_tokens = f"slice(tokens, {_UNROLL_LIMIT + 1}, size(tokens))"
        all_bits = f"{_token_bitmap_sql(range(_UNROLL_LIMIT))} ^ aggregate({tail_tokens}, 0L, (bits, t) -> {flip_bit})"
        odd_bits = (
            f"aggregate(tokens, 0L, (bits, t) -> if((t & 64) = 0, bits, {flip_bit}))"
        )
        size = "size(tokens)"
        prefix_length = (
            f"int({100 - self._percent}L * {size} div 100 + {_min_overlap_sql(size)})"
        )
        return (
            self._lines.withColumn(
                "grades", _compute_log_frequencies(self._lines, n_slots).scalar()
            )
            .withColumn(
                "tokens", expr(f"sort_array(transform({_WORD_SET_SQL}, h -> {token}))")
            )
            .selectExpr(
                *_POSITION_COLUMNS,
                "row_key",
                f"bigint({size}) AS size",
                f"{all_bits} AS all_bits",
                f"if({size} > {_MAX_SIZE_FOR_64_BITS}, {odd_bits}, NULL) AS odd_bits",
                f"slice(tokens, 1, {prefix_length}) AS prefix",
                f"{pair_codes_sql(prefix_length, self._percent)} AS pairs",
                f"xxhash64(slice(tokens, {prefix_length}, 2)) AS kin",
            )
        )

    def _alike(self) -> str:
        """Build the SQL predicate for the length and bitmap filters."""
        p = self._percent
        return (
            f"100 * least(x.size, y.size) >= {p} * greatest(x.size, y.size)"
            f" AND {100 + p} * {_BITMAP_DISTANCE} <= {100 - p} * (x.size + y.size)"
        )

    def _likely_pairs(self, signatures: DataFrame) -> DataFrame:
        """Pair each line with the nearest of a few early lines that have its prefix's last tokens.

        Edits introduce rare words, so the prefix of a heavily edited copy ends on tokens that lie
        mid-prefix in closer copies. The first lines of a large block therefore also serve as
        representatives for the blocking keys of those shorter prefixes.
        """
        block_sizes = materialize(signatures.groupBy("kin").count().filter("count > 1"))
        probes = materialize(
            signatures.filter(BloomFilter(block_sizes, "kin").passes())
        )
        shorter_prefix_keys = "transform(slice(prefix, 2, size(prefix)), (t, i) -> xxhash64(prefix[i], t))"
        block_keys = f"explode(array_append(if(count >= {_KIN_FIRSTS}, {shorter_prefix_keys}, array()), kin)) AS kin"
        representatives = (
            _first_lines_per_salt(probes, _KIN_FIRSTS)
            .join(block_sizes, "kin")
            .selectExpr(block_keys, *_SUMMARY_COLUMNS)
        )
        return self._nearest(
            probes,
            materialize(_first_lines_per_salt(representatives, _MAX_LIKELY_MATCHES)),
        )

    def _likely_crowded_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each unresolved line with the nearest of a few early lines in large cells it probes.

        This catches near-duplicates whose edits gave them a unique blocking key.
        """
        index = self._index(entries).withColumnRenamed("cell", "kin")
        large_cells = materialize(
            index.groupBy("kin").count().filter(f"count > {_LARGE_CELL_SIZE}")
        )
        probes = self._probes(entries).withColumnRenamed("cell", "kin")
        filtered_probes, filtered_index = (
            df.join(large_cells, "kin", "left_semi") for df in (probes, index)
        )
        return self._nearest(
            materialize(filtered_probes),
            _first_lines_per_salt(filtered_index, _KIN_FIRSTS),
            repeats=True,
        )

    def _nearest(
        self, probes: DataFrame, representatives: DataFrame, repeats: bool = False
    ) -> DataFrame:
        """Pair each line with its nearest earlier `representatives` by bitmap distance.

        Set `repeats` to deduplicate pairs that can share more than one blocking key.
        """
        (lanes,) = Lanes.sampled(
            probes.select("kin", *_POSITION_COLUMNS), ["kin"], 2 * _MAX_LIKELY_MATCHES
        )
        summary = struct(*_SUMMARY_COLUMNS)
        pairs = (
            lanes.join(
                probes.select("kin", summary.alias("x")),
                representatives.select("kin", summary.alias("y")),
                xxhash64("x"),
            )
            .filter(f"{_Y_PRECEDES_X} AND {self._alike()}")
            .selectExpr(
                "x.doc_id", "x.line_no", "y.doc_id", "y.line_no", _BITMAP_DISTANCE
            )
            .toDF(*_POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS, "difference")
        )
        pairs = pairs.distinct() if repeats else pairs
        return top_k(
            pairs,
            _POSITION_COLUMNS,
            ["difference", *_EARLIER_POSITION_COLUMNS],
            _MAX_VERIFIED_MATCHES,
        )

    def _sparse_pairs(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs for keys shared by at most about a thousand lines."""
        # The optimizer barrier lets both sides of the join reuse one shuffle.
        partitioned = (
            entries.select(*_ENTRY_COLUMNS)
            .repartition("key")
            .filter(_OPTIMIZER_BARRIER)
        )
        probes = partitioned.filter("NOT settled")
        index = partitioned.filter(self._is_indexed())
        joined = probes.alias("x").join(index.alias("y"), expr("x.key = y.key"))
        # Implied by the full filters, but reads only two fields of `y` and rejects nearly all pairs.
        p = self._percent
        max_overlap = _max_overlap_sql("x.size", "x.rest")
        prefilter = f"""{p} * bit_count(x.all_bits ^ y.all_bits) <= {100 - p} * {max_overlap}
            AND {p} * x.size <= 100 * y.size
            AND {p} * (x.size + y.size) <= {100 + p} * {max_overlap}"""
        return self._candidates(joined.filter(prefilter).filter(_OPTIMIZER_BARRIER))

    def _crowded_pairs(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs for hot keys.

        Entries flagged `usual` are not joined with each other, and cells that contain only later,
        resolved lines are not probed.
        """
        position = struct(*_POSITION_COLUMNS)
        usual_flags_to_probe = "if(usual, array(false), array(false, true))"
        index = self._index(entries).withColumn("cell", xxhash64("cell", "usual"))
        probes = materialize(
            self._probes(entries)
            .withColumn("kind", expr(f"explode({usual_flags_to_probe})"))
            .withColumn("cell", xxhash64("cell", "kind"))
            .join(index.groupBy("cell").agg(F.min(position).alias("first")), "cell")
            .filter(~col("lane") | (col("first") < position))
            .select("cell", struct(*_ENTRY_COLUMNS).alias("x"))
        )
        index = index.select("cell", struct(*_ENTRY_COLUMNS).alias("y"))
        return self._candidates(tiled_join(probes, index, "cell", _TILE_SIZE))

    def _index(self, entries: DataFrame) -> DataFrame:
        """Build the index side of the join, with `cell` hashing the key, size band and `settled`."""
        cell_expr = f"xxhash64(key, {_size_band_sql('size')}, settled) AS cell"
        return entries.filter(self._is_indexed()).selectExpr("*", cell_expr)

    def _probes(self, entries: DataFrame) -> DataFrame:
        """Build the probe side: each unresolved entry, once per `cell` that may contain a match.

        The fewer tokens remain, the smaller a match must be, so a copy with too many unique words is
        not compared with the rest of its cluster. `lane` is true for cells of resolved lines.
        """
        p = self._percent
        min_size = min_match_size_sql("size", p)
        max_size = f"{100 + p} * {_max_overlap_sql('size', 'rest')} div {p} - size"
        return (
            entries.filter("NOT settled")
            .withColumn("lane", expr("explode(array(false, true))"))
            .withColumn(
                "largest", expr(f"if(lane, {max_size}, least({max_size}, size))")
            )
            .filter(f"largest >= {min_size}")
            .withColumn(
                "band",
                expr(
                    f"explode(sequence({_size_band_sql(min_size)}, {_size_band_sql('largest')}))"
                ),
            )
            .withColumn("cell", xxhash64("key", "band", "lane"))
        )

    def _is_indexed(self) -> str:
        """Build the SQL predicate that selects the entries to index.

        Between two unresolved lines, the larger probes for the smaller, so indexing a shorter prefix
        is enough. A resolved line does not probe, so smaller lines must be able to find it too.
        """
        p = self._percent
        return f"settled OR {100 + p} * {_max_overlap_sql('size', 'rest')} >= {2 * p} * size"

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Keep pairs that pass all filters and whose later line is unresolved; count shared keys."""
        p = self._percent
        min_overlap = _min_overlap_sql("least(x.size, y.size)")
        condition = f"""(y.settled OR y.size <= x.size) AND {self._alike()}
            AND {100 + p} * (least(x.rest, y.rest) + {min_overlap} - 1) >= {p} * (x.size + y.size)
            AND ({_Y_PRECEDES_X} OR y.size < x.size AND NOT y.settled)"""
        x_position = "struct(x.doc_id, x.line_no)"
        y_position = "struct(y.doc_id, y.line_no)"
        return (
            joined.filter(condition)
            .groupBy(
                expr(f"greatest({x_position}, {y_position}) AS later"),
                expr(f"least({x_position}, {y_position}) AS earlier"),
            )
            .agg(count("*").alias("shared"), expr(f"min({min_overlap}) AS needed"))
            .select("later.*", "earlier.*", "shared", "needed")
            .toDF(*_POSITION_COLUMNS, *_EARLIER_POSITION_COLUMNS, "shared", "needed")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the later line of each candidate pair whose word sets meet the Jaccard threshold."""
        pairs = Snapshot(
            candidates.filter("earlier_id < doc_id OR earlier_no < line_no")
        )
        both_positions = (
            "stack(2, doc_id, line_no, earlier_id, earlier_no) AS (doc_id, line_no)"
        )
        word_sets = Snapshot(
            self._lines.filter(
                _line_id_prefilter(pairs.rows.selectExpr(both_positions))
            ).selectExpr(*_POSITION_COLUMNS, "row_key", f"{_WORD_SET_SQL} AS words"),
            plain=True,
        )
        p = self._percent
        overlap = "size(array_intersect(words, others))"
        matched = materialize(
            word_sets.rows.drop("row_key")
            .toDF(*_EARLIER_POSITION_COLUMNS, "others")
            .join(pairs.rows, list(_EARLIER_POSITION_COLUMNS))
            .join(word_sets.rows, list(_POSITION_COLUMNS))
            .filter(f"{100 + p}L * {overlap} >= {p}L * (size(words) + size(others))")
            # Deduplicate on a key other than the join key so Spark can still split skewed partitions.
            .select(struct(*_POSITION_COLUMNS, "row_key").alias("later"))
            .distinct()
            .select("later.*")
        )
        pairs.release()
        word_sets.release()
        return matched
