"""Parameters of the analysis, with the defaults of the December 2021 study.

All operators take these as explicit arguments; nothing is read from the environment.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Earth radius of the spherical model, metres.
EARTH_RADIUS_M = 6_371_000.0
# One nautical mile, metres.
NAUTICAL_MILE_M = 1_852.0
# Kilometres per degree used for the cheap box prefilter.
KM_PER_DEGREE = 111.0


@dataclass(frozen=True)
class StudyArea:
    """A closed period and a closed circle on the sphere."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_m: float = 50 * NAUTICAL_MILE_M
    start: str = "2021-12-01 00:00:00"
    end: str = "2021-12-31 23:59:59"

    @property
    def radius_km(self) -> float:
        return self.radius_m / 1000.0

    def with_changes(self, **kw) -> "StudyArea":
        return replace(self, **kw)


@dataclass(frozen=True)
class CleaningRules:
    """Row rules and the GPS jump rule that turn ruled lines into clean pings."""

    min_sog_kn: float = 0.5
    max_sog_kn: float = 50.0
    # Navigational statuses of vessels that are not under way (compared lower-cased, untrimmed).
    excluded_statuses: tuple[str, ...] = ("at anchor", "moored", "aground", "not under command")
    # Transmitter kinds that are not vessels (compared lower-cased, untrimmed).
    excluded_transmitters: tuple[str, ...] = ("base station", "aton")
    # Name terms whose lines are dropped when ``exclude_names`` is on (substring, any case).
    name_terms: tuple[str, ...] = ("rescue",)
    exclude_names: bool = True
    # Not-available position sentinels.
    lat_sentinels: tuple[float, ...] = (91.0,)
    lon_sentinels: tuple[float, ...] = (0.0,)
    max_implied_kn: float = 80.0
    max_gap_h: float = 6.0

    def with_changes(self, **kw) -> "CleaningRules":
        return replace(self, **kw)


@dataclass(frozen=True)
class PairRules:
    """The proximity rule: two vessels within ``max_m`` metres and ``max_s`` seconds."""

    max_m: float = 500.0
    min_m: float = 0.5
    max_s: int = 120

    def with_changes(self, **kw) -> "PairRules":
        return replace(self, **kw)


@dataclass(frozen=True)
class BoundedGrid:
    """A coarse candidate grid, kept to reproduce the candidate set of the deployed search.

    Pings are compared only across neighbouring one-minute buckets and neighbouring cells of
    ``cell_deg`` degrees, and only when both coordinate gaps are at most ``degree_bound``.
    """

    cell_deg: float = 0.01
    bucket_s: int = 60
    degree_bound: float = field(default=500.0 / 1000.0 / KM_PER_DEGREE * 1.5)


DEFAULT_AREA = StudyArea()
DEFAULT_RULES = CleaningRules()
DEFAULT_PAIRS = PairRules()
