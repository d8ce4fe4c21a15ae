"""Lossless bit packing of integer columns into 64-bit words, using only column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

_WORD_BITS = 64


class _BitField(NamedTuple):
    """A range of `width` bits of `column`, starting at bit `start`, stored at `offset` in `word`."""

    column: str
    start: int
    width: int
    word: int
    offset: int


@dataclass(frozen=True)
class Packing:
    """Bit layout that maps integer columns to the packed columns `word0`, `word1` and so on.

    The first word holds the low bits of every column. Overflow words hold the remaining bits and
    are null instead of 0, so a few large values do not widen rows that contain only small ones.
    """

    fields: tuple[_BitField, ...]

    @classmethod
    def of(cls, used_bits: Mapping[str, int | None]) -> "Packing":
        """Build the layout for up to 64 non-null columns from the `bit_or` aggregate of each."""
        widths = {
            name: ((bits or 1) % 2**64).bit_length() for name, bits in used_bits.items()
        }
        fields, word_offsets = [], [0]

        def add_field(name: str, start: int, width: int, word: int) -> None:
            fields.append(_BitField(name, start, width, word, word_offsets[word]))
            word_offsets[word] += width

        for n_packed, name in enumerate(sorted(widths, key=widths.get)):
            low_width = min(
                widths[name], (_WORD_BITS - word_offsets[0]) // (len(widths) - n_packed)
            )
            add_field(name, 0, low_width, 0)
            if high_width := widths[name] - low_width:
                if len(word_offsets) == 1 or word_offsets[-1] + high_width > _WORD_BITS:
                    word_offsets.append(0)
                add_field(name, low_width, high_width, len(word_offsets) - 1)
        return cls(tuple(fields))

    @property
    def words(self) -> list[str]:
        """The names of the packed columns."""
        return [f"word{n}" for n in range(1 + max(field.word for field in self.fields))]

    def pack(self) -> list[str]:
        """Return select expressions that pack the columns into words."""
        terms_by_word = [[] for _ in self.words]
        for column, start, width, word, offset in self.fields:
            terms_by_word[word].append(
                _move_bits_sql(f"bigint(`{column}`)", start, width, offset)
            )
        first_expr, *overflow_exprs = (" | ".join(terms) for terms in terms_by_word)
        word_exprs = [first_expr, *(f"nullif({expr}, 0L)" for expr in overflow_exprs)]
        return [f"{expr} AS {name}" for name, expr in zip(self.words, word_exprs)]

    def unpack(self, suffix: str = "") -> list[str]:
        """Return select expressions that unpack the words. Input and output names use `suffix`."""
        terms_by_column = {field.column: [] for field in self.fields}
        for column, start, width, word, offset in self.fields:
            word_expr = (
                f"coalesce(word{word}{suffix}, 0L)" if word else f"word0{suffix}"
            )
            terms_by_column[column].append(
                _move_bits_sql(word_expr, offset, width, start)
            )
        return [
            f"{' | '.join(terms)} AS `{column}{suffix}`"
            for column, terms in terms_by_column.items()
        ]


def _move_bits_sql(
    expr: str, source_offset: int, width: int, target_offset: int
) -> str:
    mask = 2**width - 1 if width < _WORD_BITS else -1
    masked_expr = f"(shiftrightunsigned({expr}, {source_offset}) & {mask}L)"
    return (
        f"shiftleft({masked_expr}, {target_offset})" if target_offset else masked_expr
    )
