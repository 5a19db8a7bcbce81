"""Study settings, validated on construction."""

from dataclasses import dataclass

PVALUE_THRESHOLD = 0.0006
FALSE_DISCOVERY_RATE = 0.01


def check_probability(name: str, value: float) -> float:
    """Return ``value`` if it lies strictly between 0 and 1."""
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value!r}")
    return value


@dataclass(frozen=True)
class ScanSettings:
    """Scan configuration: the maximum p-value for a hit, and whether to also scan the reverse strand."""

    pvalue_threshold: float = PVALUE_THRESHOLD
    both_strands: bool = False

    def __post_init__(self) -> None:
        check_probability("pvalue_threshold", self.pvalue_threshold)


FORWARD = ScanSettings()
BOTH_STRANDS = ScanSettings(both_strands=True)
