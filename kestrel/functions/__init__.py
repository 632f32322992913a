"""Column-level functions."""

from kestrel.functions.arrays import array_mean, columns_to_map, explode_array, explode_map
from kestrel.functions.columns import (
    arithmetic,
    case_when,
    cast_values,
    coalesce_values,
    concat_columns,
    format_percent,
    natural_log,
    pick_greater,
    round_values,
    share_of_total,
    text,
    with_constant,
)
from kestrel.functions.dates import (
    date_diff,
    date_sequence,
    micros_between,
    seconds_between,
    whole_seconds_between,
)
from kestrel.functions.json import json_fields, json_path
from kestrel.functions.labels import rating_label
from kestrel.functions.predicates import (
    filter_between,
    filter_boolean,
    filter_compare,
    filter_contains,
    filter_endswith,
    filter_isin,
    filter_like,
    filter_not_null,
    filter_null,
    filter_regex,
    filter_startswith,
)
from kestrel.functions.text import (
    collapse_whitespace,
    is_blank,
    md5_bucket,
    regex_replace,
    split_text,
    tokens,
    translate_chars,
)
from kestrel.functions.udf import apply_udf

__all__ = [name for name in dir() if not name.startswith("_")]
