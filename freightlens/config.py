"""Business parameters of the delivery-logistics jobs.

Every job takes a :class:`Settings`; the defaults describe the distributor
whose exports the jobs were written for. Company codes, carrier lists, place
lists and targets are parameters so another operation can reuse the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Capital zones by the first two postcode digits.
CAPITAL_ZONES = {
    "01": "Centro",
    "02": "Norte",
    "03": "Leste I",
    "04": "Sul",
    "05": "Oeste",
    "08": "Leste II (extremo)",
}

# Spellings of the capital city as it appears in invoices.
CAPITAL_NAMES = ("SAO PAULO", "SÃO PAULO")

# Municipalities of the capital's metropolitan region, without the capital.
METRO_CITIES = (
    "ARUJA", "BARUERI", "BIRITIBA MIRIM", "CAIEIRAS", "CAJAMAR", "CARAPICUIBA",
    "COTIA", "DIADEMA", "EMBU DAS ARTES", "EMBU-GUACU", "FERRAZ DE VASCONCELOS",
    "FRANCISCO MORATO", "FRANCO DA ROCHA", "GUARAREMA", "GUARULHOS",
    "ITAPECERICA DA SERRA", "ITAPEVI", "ITAQUAQUECETUBA", "JANDIRA", "JUQUITIBA",
    "MAIRIPORA", "MAUA", "MOGI DAS CRUZES", "OSASCO", "PIRAPORA DO BOM JESUS",
    "POA", "RIBEIRAO PIRES", "RIO GRANDE DA SERRA", "SALESOPOLIS", "SANTA ISABEL",
    "SANTANA DE PARNAIBA", "SANTO ANDRE", "SAO BERNARDO DO CAMPO",
    "SAO CAETANO DO SUL", "SAO LOURENCO DA SERRA", "SUZANO", "TABOAO DA SERRA",
    "VARGEM GRANDE PAULISTA",
)

# Coastal municipalities of the home state.
COAST_CITIES = (
    "SANTOS", "SAO VICENTE", "GUARUJA", "PRAIA GRANDE", "CUBATAO", "MONGAGUA",
    "ITANHAEM", "PERUIBE", "BERTIOGA", "CARAGUATATUBA", "SAO SEBASTIAO",
    "ILHABELA", "UBATUBA", "IGUAPE", "CANANEIA", "ILHA COMPRIDA",
)

# Display names for municipalities whose accents the invoices lose.
CITY_DISPLAY_NAMES = {
    "ARUJA": "Arujá", "CARAPICUIBA": "Carapicuíba", "EMBU-GUACU": "Embu-Guaçu",
    "GUARAREMA": "Guararema", "ITAPECERICA DA SERRA": "Itapecerica da Serra",
    "JUQUITIBA": "Juquitiba", "MAIRIPORA": "Mairiporã", "MAUA": "Mauá",
    "PIRAPORA DO BOM JESUS": "Pirapora do Bom Jesus", "POA": "Poá",
    "RIBEIRAO PIRES": "Ribeirão Pires", "SALESOPOLIS": "Salesópolis",
    "SANTA ISABEL": "Santa Isabel", "SANTANA DE PARNAIBA": "Santana de Parnaíba",
    "SANTO ANDRE": "Santo André", "SAO BERNARDO DO CAMPO": "São Bernardo do Campo",
    "SAO CAETANO DO SUL": "São Caetano do Sul",
    "SAO LOURENCO DA SERRA": "São Lourenço da Serra",
    "TABOAO DA SERRA": "Taboão da Serra",
    "GUARUJA": "Guarujá", "CUBATAO": "Cubatão", "MONGAGUA": "Mongaguá",
    "ITANHAEM": "Itanhaém", "PERUIBE": "Peruíbe", "SAO VICENTE": "São Vicente",
    "SAO SEBASTIAO": "São Sebastião", "CANANEIA": "Cananéia",
    "CARAGUATATUBA": "Caraguatatuba",
}

# Words kept lower case inside title-cased place names.
NAME_PARTICLES = ("da", "das", "de", "do", "dos", "e")

# State to macro-region (official grouping); US is the export destination.
STATE_REGIONS = {
    "AC": "Norte", "AM": "Norte", "AP": "Norte", "PA": "Norte",
    "RO": "Norte", "RR": "Norte", "TO": "Norte",
    "AL": "Nordeste", "BA": "Nordeste", "CE": "Nordeste", "MA": "Nordeste",
    "PB": "Nordeste", "PE": "Nordeste", "PI": "Nordeste", "RN": "Nordeste",
    "SE": "Nordeste",
    "DF": "Centro-Oeste", "GO": "Centro-Oeste", "MS": "Centro-Oeste",
    "MT": "Centro-Oeste",
    "ES": "Sudeste", "MG": "Sudeste", "RJ": "Sudeste", "SP": "Sudeste",
    "PR": "Sul", "RS": "Sul", "SC": "Sul",
    "US": "Exterior",
}
NO_REGION = "(SEM REGIÃO)"

# Inter-site transfer customers, as the invoices spell them (upper case,
# names cut to 15 characters).
INTERNAL_CUSTOMERS = (
    "LATVALE CD LEST",
    "LATVALE CD SUL",
    "LATVALE F SERRA",
    "LATVALE MATRIZ",
    "LATVALE UN BAUR",
    "LATVALE UN OURO",
)

# Placeholder labels used across the reports.
NO_PLATE = "(sem placa)"
NO_CARRIER = "(sem transportadora)"
NO_CHANNEL = "(sem cadastro)"
NULL_CUSTOMER = "(null)"


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs."""

    home_state: str = "SP"
    primary_company: str = "09"
    partner_company: str = "30"
    redelivery_reason_code: int = 2014
    weight_factor: float = 1.1
    primary_carriers: tuple[int, ...] = tuple(range(41001, 41013))
    partner_carriers: tuple[int, ...] = (41900,)
    carrier_renames: dict[str, str] = field(
        default_factory=lambda: {"CD NORTE": "FROTA PARCEIRA"})
    departure_tolerance_days: int = 7
    out_of_hours_reason: str = "FORA DE HORARIO"
    weight_band_limits: tuple[float, float, float] = (20.0, 50.0, 100.0)
    occupancy_target: float = 84.0
    occupancy_mid_tier: float = 60.0
    cost_target: float = 0.67
    fleet_target: float = 80.0
    fleet_high_tier: float = 90.0
    fleet_mid_tier: float = 70.0
    internal_prefix: str = "LATVALE"
    internal_customers: tuple[str, ...] = INTERNAL_CUSTOMERS

    @property
    def monitored_carriers(self) -> tuple[int, ...]:
        """Carriers whose redeliveries are reported: both operations' lists."""
        return tuple(self.primary_carriers) + tuple(self.partner_carriers)

    @property
    def weight_band_labels(self) -> tuple[str, str, str, str]:
        a, b, c = (int(x) for x in self.weight_band_limits)
        return (f"0 a {a} kg", f"{a + 1} a {b} kg", f"{b + 1} a {c} kg", f"+ {c + 1} kg")


DEFAULT = Settings()
