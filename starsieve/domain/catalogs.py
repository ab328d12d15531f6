"""Cleaning rules for the KOI, TOI and K2 catalogues."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from fnmatch import fnmatchcase

ROW_ID_COL = "source_row"


@dataclass(frozen=True)
class CatalogConfig:
    """Configuration for reading and cleaning an archive export. All rules use logical column names."""

    source: str
    # File name substrings that identify the source.
    file_name_hints: tuple[str, ...]
    # Accepted headers in order of preference; the first in each group is the logical name. The
    # first five groups are the key, disposition, period, radius and temperature.
    aliases: tuple[tuple[str, ...], ...]
    dispositions: tuple[str, ...]
    ranges: dict[str, tuple[float, float]]
    # Identifier and provenance columns (names or glob patterns) excluded from the features.
    metadata: tuple[str, ...]
    # Strict mode requires an exact disposition match, rejects rows outside the inclusive ranges
    # and keeps every column. Lenient mode matches dispositions by substring, sets values outside
    # the exclusive ranges to null and drops nearly empty columns.
    strict: bool = False
    has_markup: bool = False
    # Stratify the holdout set by whether this column is populated instead of by disposition.
    stratify_by_presence_of: str | None = None
    # Flag column that marks an object's preferred solution.
    preferred_flag: str | None = None

    @property
    def table(self) -> str:
        return f"{self.source}_catalog"

    @property
    def key(self) -> str:
        return self.aliases[0][0]

    @property
    def disposition(self) -> str:
        return self.aliases[1][0]

    @property
    def essentials(self) -> list[str]:
        return [names[0] for names in self.aliases[:5]]

    def resolve(self, header: Collection[str]) -> dict[str, str]:
        """Map each logical name to its first alias present in `header`, omitting names with no match."""
        matches = {
            names[0]: [name for name in names if name in header]
            for names in self.aliases
        }
        return {
            logical_name: aliases[0]
            for logical_name, aliases in matches.items()
            if aliases
        }

    def is_metadata(self, column: str) -> bool:
        return any(fnmatchcase(column, pattern) for pattern in self.metadata)


KOI = CatalogConfig(
    source="koi",
    file_name_hints=("koi", "kepler", "cumulative"),
    aliases=(
        ("kepid", "koi_kepid", "id"),
        ("koi_disposition", "disposition", "koi_pdisposition"),
        ("koi_period", "period", "orbital_period"),
        ("koi_prad", "radius", "planet_radius"),
        ("koi_teq", "equilibrium_temp", "temperature"),
        ("koi_sma", "semimajor_axis"),
        ("koi_dor", "duration_ratio"),
    ),
    dispositions=("CONFIRMED", "CANDIDATE", "FALSE POSITIVE"),
    ranges={
        "koi_period": (0, 10_000),
        "koi_prad": (0, 50),
        "koi_teq": (0, 5_000),
        "koi_sma": (0, 100),
    },
    metadata=tuple("""
        kepid kepoi_name kepler_name ra_str dec_str koi_delivname koi_vet_stat koi_disposition
        koi_pdisposition koi_limbdark_mod koi_trans_mod koi_comment koi_vet_date koi_tce_delivname
        koi_datalink_* koi_disp_prov koi_parm_prov koi_sparprov koi_fittype
        """.split()),
    strict=True,
)

TOI = CatalogConfig(
    source="toi",
    file_name_hints=("toi", "tess"),
    aliases=(
        ("toi", "TIC", "tic_id"),
        ("tfopwg_disp", "disposition", "toi_disposition"),
        ("pl_orbper", "period", "orbital_period"),
        ("pl_rade", "radius", "planet_radius"),
        ("pl_eqt", "equilibrium_temp", "temperature"),
        ("pl_insol", "insolation"),
        ("st_teff", "stellar_temp", "teff"),
        ("st_rad", "stellar_radius"),
        ("st_mass", "stellar_mass"),
    ),
    dispositions=("CP", "PC", "FP", "CONFIRMED", "CANDIDATE", "FALSE POSITIVE"),
    ranges={
        "pl_orbper": (0, 10_000),
        "pl_rade": (0, 50),
        "pl_eqt": (0, 5_000),
        "pl_insol": (0, 10_000),
        "st_teff": (2_000, 10_000),
        "st_rad": (0, 100),
        "st_mass": (0, 10),
    },
    metadata=tuple("""
        tid toi toidisplay toipfx ctoi_alias tfopwg_disp rastr decstr toi_created rowupdate
        release_date
        """.split()),
)

K2 = CatalogConfig(
    source="k2",
    file_name_hints=("k2",),
    aliases=(
        ("pl_name", "name", "planet_name"),
        ("disposition", "k2c_disp", "pl_disposition"),
        ("pl_orbper", "period", "orbital_period"),
        ("pl_rade", "radius", "planet_radius"),
        ("pl_eqt", "equilibrium_temp", "temperature"),
    ),
    dispositions=("CONFIRMED", "CANDIDATE", "CP", "K2-", "FALSE POSITIVE", "FP"),
    ranges={"pl_orbper": (0, 10_000), "pl_rade": (0, 50), "pl_eqt": (0, 5_000)},
    metadata=tuple("""
        *name *str *_pubdate pl_letter tic_id gaia_id disc_year releasedate rowupdate pl_tsystemref
        st_spectype pl_bmassprov soltype htm20 x y z
        """.split()),
    has_markup=True,
    stratify_by_presence_of="pl_pubdate",
    preferred_flag="default_flag",
)

CATALOGS = {catalog.source: catalog for catalog in (KOI, TOI, K2)}
