"""Column-expression helpers shared by the operators."""

from cellmeter.functions.text import (
    let,
    digits_only,
    first_line_matching,
    first_of_list,
    line_array,
    nullif_empty,
    regex_group,
    strip_ws,
    tokens,
)
