"""Expressions for extracting values from lead forms and URL tags."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, flatten, get, lit, regexp_extract_all


def _answer_lists(question: str) -> Column:
    matching_entries = F.filter("field_data", lambda entry: entry["name"] == question)
    return matching_entries["values"]


def first_answer(question: str) -> Column:
    """Return the first value of a lead's first entry for ``question``, ignoring later entries."""
    return get(get(_answer_lists(question), 0), 0)


def all_answers(question: str) -> Column:
    """Return the values of all of a lead's entries for ``question`` as a flat array."""
    return flatten(array_compact(_answer_lists(question)))


def extract_url_tag(tags_col: str, key: str) -> Column:
    """Extract the first value for ``key`` from an ``&``-separated query string, without decoding."""
    return get(
        regexp_extract_all(tags_col, lit(rf"(?:\A|&){re.escape(key)}=([^&]*)"), 1), 0
    )
