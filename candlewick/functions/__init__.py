"""Column functions: exact rounding, time text, payload decoding and encoding."""

from candlewick.functions.numeric import round_binary, with_python_float_text, python_text
from candlewick.functions.timetext import (
    iso_instant, utc_iso_text, utc_hms, window_label, epoch_micros,
)
from candlewick.functions.payload import (
    decode_utf8, parse_tick, tick_json, arrival_key, arrival_parts,
)

__all__ = [
    "round_binary", "with_python_float_text", "python_text",
    "iso_instant", "utc_iso_text", "utc_hms", "window_label", "epoch_micros",
    "decode_utf8", "parse_tick", "tick_json", "arrival_key", "arrival_parts",
]
