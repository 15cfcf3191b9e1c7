"""Segment header parsing.

Ignoring blank lines and ``#`` comments, a header has one recording line followed by one line per channel::

    name n_channels fs sig_len [clock]
    file format gain[(baseline)]/unit bits zero first checksum block signal_name
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "[^ ]++"
_COUNT = "([0-9]{1,9})"
_INTEGER = "(-?[0-9]{1,9})"
_DECIMAL = r"([0-9]++(?:\.[0-9]++)?)"
_RECORDING_LINE = rf"\A{_WORD} ++{_COUNT} ++{_DECIMAL} ++{_COUNT}(?: ++{_WORD})?\z"
_CHANNEL_LINE = (
    rf"(?s)\A{_WORD} ++(16|80) ++{_DECIMAL}(?:\({_INTEGER}\))?/({_WORD}) ++{_WORD} ++{_INTEGER}"
    rf"(?: ++{_WORD}){{3}} ++(.+)\z"
)


def parse_header(body: Column) -> Column:
    """Parse a header, returning null if it is malformed. Invalid content never raises an error.

    The result is a struct of ``n_channels``, ``fs``, ``sig_len`` and ``channels``, an array of structs
    of ``signal_format``, ``gain``, ``baseline``, ``unit`` and ``signal_name``.
    """
    lines = F.transform(
        F.split(F.make_valid_utf8(body.cast("string")), r"\r?\n"),
        lambda line: F.trim(line),
    )
    lines = F.filter(lines, lambda line: (line != "") & ~line.startswith("#"))
    return _evaluate_once(
        _evaluate_once(lines, _parse_header_lines), _null_if_malformed
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_header_lines(lines: Column) -> Column:
    def build_header(n_channels: Column, fs: Column, sig_len: Column) -> Column:
        channel_lines = F.slice(lines, 2, F.size(lines))
        return F.struct(
            n_channels.cast("int").alias("n_channels"),
            fs.cast("double").alias("fs"),
            sig_len.cast("bigint").alias("sig_len"),
            F.transform(
                channel_lines,
                lambda line: _match_groups(line, _CHANNEL_LINE, 6, _channel_struct),
            ).alias("channels"),
        )

    return _match_groups(F.get(lines, 0), _RECORDING_LINE, 3, build_header)


def _channel_struct(
    fmt: Column,
    gain: Column,
    baseline: Column,
    unit: Column,
    adc_zero: Column,
    name: Column,
) -> Column:
    return F.struct(
        fmt.cast("int").alias("signal_format"),
        gain.cast("double").alias("gain"),
        F.when(baseline == "", adc_zero)
        .otherwise(baseline)
        .cast("int")
        .alias("baseline"),
        unit.alias("unit"),
        name.alias("signal_name"),
    )


def _match_groups(
    line: Column, pattern: str, n_groups: int, func: Callable[..., Column]
) -> Column:
    """Return ``func(*groups)`` if the line matches, else null. To match only once, the line is rewritten as
    newline-delimited capture groups and then split. This is safe because a line cannot contain a newline.
    """
    delimited = F.regexp_replace(
        line, pattern, "\n".join(f"${group + 1}" for group in range(n_groups))
    )
    return _evaluate_once(
        F.split(delimited, "\n"),
        lambda groups: F.when(
            F.size(groups) == n_groups,
            func(*(groups[group] for group in range(n_groups))),
        ),
    )


def _null_if_malformed(header: Column) -> Column:
    channels = header["channels"]
    signal_format = F.get(channels, 0)["signal_format"]
    well_formed = (
        (header["fs"] > 0)
        & (header["n_channels"] > 0)
        & (header["n_channels"] == F.size(channels))
        & F.forall(
            channels,
            lambda channel: (channel["gain"] > 0)
            & (channel["signal_format"] == signal_format),
        )
    )
    return F.when(well_formed, header)
