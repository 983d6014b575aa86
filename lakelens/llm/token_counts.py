"""Count a document's tokens per field or section.

Tokenising sections separately gives counts that do not sum to the total, because tokens change at the boundaries.
Instead, the full text is encoded once and the tokens' character spans are interval-joined to the sections. Both lists
are sorted and belong to the same row, so the join is a task-local binary search with no shuffle.
"""

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    length,
    lit,
    struct,
)

from lakelens.llm.batches import (
    Ragged,
    apply_in_slices,
    sanitize_utf8,
    to_python_strings,
    to_struct_array,
)
from lakelens.llm.corpus import or_empty
from lakelens.llm.tokenizer import TextTokenizer, broadcast_tokenizer

SECTIONS_SCHEMA = "array<struct<name string, start bigint, end bigint>>"
COUNTS_SCHEMA = (
    "struct<n_tokens bigint, n_unassigned bigint, "
    "sections array<struct<name string, start bigint, end bigint, n_tokens bigint, n_crossing bigint>>>"
)
LINE_PATTERN = r"(?P<line>[^\n]*\n+|[^\n]+)"

# Each rule is a sort key. A token is allocated to the overlapping section with the lowest key, or the earliest on ties.
ALLOCATION_RULES = {
    "largest_overlap": lambda section, overlap: -overlap,
    "first": lambda section, overlap: section,
    "last": lambda section, overlap: -section,
}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: Path | str,
    sections: Column,
    rule: str = "largest_overlap",
    text: Column | str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_unassigned` and `sections`, in text order with per-section counts.

    `sections` lists `(name, start, end)` in code points, with an exclusive end. Sections are clipped to the text, and
    an overlap belongs to the section that starts first. A null start or end defaults to that of the text, and a null
    list is treated as empty. A token contained in a section counts towards it. A token that crosses a boundary is
    allocated to one overlapping section, chosen by `rule` from `ALLOCATION_RULES`, and also counts in that section's
    `n_crossing`. A token that overlaps no section is unassigned, so the counts always sum to `n_tokens`.

    A null or empty text has no tokens. Rows are processed independently, so duplicates and null ids are preserved.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"The rule must be one of {sorted(ALLOCATION_RULES)}, not {rule!r}"
        )
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_slice_tokens(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        return _count(get_tokenizer(), texts, spans, rule)

    non_null_sections = coalesce(array_compact(sections.cast(SECTIONS_SCHEMA)), array())
    counts = apply_in_slices(
        count_slice_tokens, COUNTS_SCHEMA, sanitize_utf8(text), non_null_sections
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def extract_regex_sections(text: Column | str, pattern: str = LINE_PATTERN) -> Column:
    """Return one section per regex match, named after the capture group that matched."""
    regex = re.compile(pattern)

    def find_sections(texts: pa.Array) -> pa.Array:
        matches_per_text = [
            list(regex.finditer(doc_text)) for doc_text in to_python_strings(texts)
        ]
        matches = [match for text_matches in matches_per_text for match in text_matches]
        starts, ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        spans = to_struct_array(
            name=pa.array([match.lastgroup for match in matches], pa.string()),
            start=starts,
            end=ends,
        )
        return Ragged.of_lengths(
            spans, [len(text_matches) for text_matches in matches_per_text]
        ).to_lists()

    return apply_in_slices(find_sections, SECTIONS_SCHEMA, sanitize_utf8(text))


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate string columns with a separator, returning the text and one section per field."""
    sections, start = [], lit(0)
    for field in fields:
        end = start + length(or_empty(field))
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *map(or_empty, fields)), array(*sections)


def _count(
    tokenizer: TextTokenizer, texts: pa.Array, sections: pa.ListArray, rule: str
) -> pa.StructArray:
    """Count tokens per section, using offsets into the concatenated texts so that one join covers the whole slice."""
    n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    text_starts = np.cumsum(n_chars) - n_chars
    token_starts, token_ends = tokenizer.spans(texts)
    token_shift = np.repeat(text_starts, token_starts.lengths)

    input_sections = Ragged.of_lengths(
        sections.flatten(), pc.list_value_length(sections).to_numpy()
    )
    names, starts, ends = input_sections.values.flatten()
    text_indices = input_sections.owners()
    text_lengths = n_chars[text_indices]
    shift = text_starts[text_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(
        ends.fill_null(np.iinfo(np.int64).max).to_numpy(), starts, text_lengths
    )
    order = np.lexsort((starts, text_indices))
    starts = starts[order] + shift
    ends = np.maximum.accumulate(ends[order] + shift)
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    n_contained, n_crossing = _allocate_tokens(
        token_starts.values + token_shift,
        token_ends.values + token_shift,
        starts,
        ends,
        rule,
    )
    section_counts = to_struct_array(
        name=names.take(order),
        start=starts - shift,
        end=ends - shift,
        n_tokens=n_contained + n_crossing,
        n_crossing=n_crossing,
    )
    return to_struct_array(
        n_tokens=token_starts.lengths,
        n_unassigned=token_starts.lengths
        - input_sections.sums(n_contained + n_crossing),
        sections=Ragged(section_counts, input_sections.offsets).to_lists(),
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each section's contained tokens and allocated crossing tokens. Sections must be sorted and disjoint."""
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_end = np.searchsorted(token_starts, ends)
    contained_start = np.minimum(np.searchsorted(token_starts, starts), overlap_end)
    contained_end = np.clip(
        np.searchsorted(token_ends, ends, "right"), contained_start, overlap_end
    )

    crossing_tokens = Ragged.of_ranges(
        np.append(overlap_start, contained_end), np.append(contained_start, overlap_end)
    )
    token, section = (
        crossing_tokens.values,
        np.tile(np.arange(len(starts)), 2)[crossing_tokens.owners()],
    )
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    token, section, overlap = (
        column[overlap > 0] for column in (token, section, overlap)
    )
    priority_order = np.lexsort(
        (section, ALLOCATION_RULES[rule](section, overlap), token)
    )
    _, best_indices = np.unique(token[priority_order], return_index=True)
    return contained_end - contained_start, np.bincount(
        section[priority_order][best_indices], minlength=len(starts)
    )
