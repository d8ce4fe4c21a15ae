"""Synthetic labelled examples for training the PII model on corpora without annotations.

Fake PII values and similar-looking non-PII values are inserted between words from the corpus.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tiecast.llm.documents import select_id_and_text
from tiecast.llm.pii_candidates import KIND_CUES, KINDS, OTHER_CUES, iban_remainder
from tiecast.llm.sampling import bounded_sample

# Placeholders: `#` is any digit, `N` a digit from 2 to 9, `H` a hex digit, `U` an uppercase letter
# or digit, `*` any letter or digit, `W` a word, and `??` the IBAN check digits.
_PII_FORMATS = (
    "W@W.com|W.W@W.example.org|W##@W#.de|Wé@Wü.fr|W [at] W [dot] com|W(at)W.net|W.W @ W.org"
    "|W{at}W{dot}es|W [AT] W.info|W@W dot com",
    "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH|2001:HHH:HH::HHHH|fe80::HHH:HHHH:HHHH:HHHH"
    "|2HHH:HHH::H|2HHH:HHH:H:H:HH:HHH:HHHH:H",
    "4### #### #### ####|5###-####-####-####|N###.####.####.####|37## ###### #####"
    "|################|4###############|34#############|#### #### #### ####",
    "(N##) N##-####|N##-N##-####|N##.N##.####|1-8##-N##-####|+1 (###) N##-####|0# ## ## ## ##"
    "|0#.##.##.##.##|0N# #######|0N##/######|+N# ### ######|00N# ### #######|+N## ######"
    "|0N## ### ####|N## N## ####|+N##########|00 N# # ## ## ## ##|+N# # ## ## ## ##"
    "|00 N# ## ## ## ## ##|00 N# ### ### ###|011 N# ## #### ####|0N# #### ####|(0N#) ######",
    "DE?? #### #### #### #### ##|FR?? #### #### #### #### #### ###|GB?? UUUU #### #### #### ##"
    "|ES??####################|BE?? #### #### ####|GB??UUUU##############|###-##-####",
    f"sk-{'*' * 32}|key_{'*' * 24}|pat_{'*' * 36}|{'*' * 40}|{'*' * 22}==|AK{'U' * 17}#",
)
_NON_PII_FORMATS = (
    "20##-0N-1#|1#.0N.19##|0N/2#/20##|20##-1#-0N 1#:##:##|1#:##:##|#:##:##|19##-20##|N ### ###"
    "|N#.###.###|N.###.###.###|N#####.##|#.########|N#.######|978-#-###-#####-#|978##########"
    "|N#.#.####.###|###-####|## ## ## ##|# # # # # # #|19## 19## 20##|1############|W@W|W @ W"
    "|W@N.#.#|W @ N#.##|HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|a##########fHH|##########cHHHH"
    "|HHe################b|HHHHHHHH-####-####-####-HHHHHHHHHHHH|add::bad|N::N|$N######"
    "|key W|token W|secret W|password is W|W-W-W-W-20##|W/W/20##/0N/W-W|W_W_W_W_vN"
)
# Whether these formats are PII depends on the preceding cue word; without one they are non-PII.
_AMBIGUOUS_FORMATS = {
    "phone": "N#########|N########|N## ### ###|N##-####|0##########|N######",
    "card": "4############|N#################|N#############|6##################",
    "account": "N########|N## ## ####",
    "secret": f"{'H' * 32}|{'H' * 40}|{'H' * 64}|WN#|W!20##|W$W#|***#****|U**#**&***#|W-W-N",
}
_VALUE_DELIMITERS = [("", "")] * 6 + [('"', '"'), ("", "."), ("", ","), ("", "!")]
_CUE_SEPARATORS = [" ", " ", ": ", ": ", " is ", " = ", "="]
_FALLBACK_WORDS = "and from here more some that the this with".split()

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_synthetic_examples(
    docs: DataFrame,
    n_documents: int = 200,
    n_examples: int = 8_000,
    filler_chars: int = 2_000,
) -> DataFrame:
    """Generate `n_examples` short texts with ground-truth `spans`.

    Filler words come from the first `filler_chars` characters of `n_documents` documents. The
    documents are sampled by hash, so the output is deterministic for a given corpus.
    """
    text_prefixes = select_id_and_text(docs).selectExpr(
        f"left(text, {filler_chars}) AS text"
    )
    sample = bounded_sample(text_prefixes, n_documents)
    words = [word for row in sample for word in row.text.split() if word.isalpha()]
    generator = _ExampleGenerator(words + _FALLBACK_WORDS)
    examples = pa.Table.from_pylist(
        [generator.example() for _ in range(n_examples)], _EXAMPLE_SCHEMA
    )
    return docs.sparkSession.createDataFrame(
        examples, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


class _ExampleGenerator:
    def __init__(self, words: list[str]):
        self._words = words
        self._random = random.Random(0)

    def example(self) -> dict:
        """Generate an example with one or two consecutive PII or non-PII values in filler text."""
        choose = self._random.choice
        text = " ".join(self._random.choices(self._words, k=choose(range(6))))
        spans = []
        for _ in range(choose([1, 1, 1, 2])):
            kind, cue, formats = self._case()
            value = "".join(self._fill(choose(formats.split("|"))))
            if "??" in value:
                value = value.replace(
                    "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
                )
            prefix, suffix = choose(_VALUE_DELIMITERS)
            text = (
                f"{text} {cue}{choose(_CUE_SEPARATORS) if cue else ''}{prefix}".lstrip()
            )
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += value + suffix
        trailing_words = self._random.choices(self._words, k=choose(range(3)))
        return {"text": " ".join([text, *trailing_words]), "spans": spans}

    def _case(self) -> tuple[str | None, str, str]:
        """Sample a value's PII kind (None for non-PII), its cue word and its possible formats."""
        choose = self._random.choice
        draw = self._random.random()
        if draw < 0.4:
            kind, cues, formats = choose(list(zip(KINDS, KIND_CUES, _PII_FORMATS)))
            return kind, choose(["", choose(cues)]), formats
        if draw < 0.8:
            return None, choose(["", choose(OTHER_CUES)]), _NON_PII_FORMATS
        if draw < 0.83:
            return None, choose(OTHER_CUES), "#" * 16
        kind, formats = choose(list(_AMBIGUOUS_FORMATS.items()))
        if draw < 0.91:
            return kind, choose(KIND_CUES[KINDS.index(kind)]), formats
        return None, choose(["", choose(OTHER_CUES)]), formats

    def _fill(self, template: str) -> Iterator[str]:
        choices = {
            "#": string.digits,
            "N": "23456789",
            "H": "0123456789abcdef",
            "W": self._words,
        }
        choices["U"] = string.ascii_uppercase + string.digits
        choices["*"] = string.ascii_letters + string.digits
        return (self._random.choice(choices.get(char, char)) for char in template)
