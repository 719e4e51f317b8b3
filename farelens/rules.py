"""Domain vocabulary for airfare capture parsing.

Every operator takes a :class:`Rules` object instead of reading module
globals, so the same jobs run on another site's vocabulary by passing a
different instance.  Patterns are Java regular expressions (Spark evaluates
them on the JVM); the flags they need are part of each pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sellers recognised on an offer line (lower case, no spaces), unordered.
VENDORS = (
    "123milhas", "aeromexico", "agoda", "airbnb", "aircanada", "airfrance",
    "americanairlines", "ancoradouro", "azul", "booking.com", "capoviagens",
    "cestarollitravel", "confianca", "cvc", "decolar", "esferatur", "expedia",
    "flipmilhas", "flytourgapnet", "gol", "googleflights", "gotogate", "hoteis.com",
    "hurb", "iberia", "jetsmart", "kayak", "kissandfly", "kiwi.com", "latam",
    "lufthansa", "maxmilhas", "momondo", "mrsmrssmith", "mytrip", "passagenspromo",
    "primetour", "queensberryviagens", "rexturadvance", "sakuratur", "skyscanner",
    "submarinoviagens", "tap", "traveloka", "trendoperadora", "trip.com",
    "unitedairlines", "viajanet", "visualturismo", "voepass", "vrbo", "zarpo", "zupper",
)

# Operating airlines, in the priority order used when several are named.
AIRLINES = (
    "gol", "latam", "azul", "voepass", "jetsmart", "airfrance", "unitedairlines",
    "iberia", "lufthansa", "aeromexico", "aircanada", "americanairlines", "tap",
)

# Routes whose offers are published.
PUBLISHED_ROUTES = (
    "BELGRU", "BSBGRU", "CGHGIG", "CGHREC", "FORGRU", "GIGCGH",
    "GRUMCZ", "GRUREC", "GRUSSA", "RECGRU", "SAOMCZ",
)

# Portuguese month abbreviations, January first.
MONTHS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

# Text that ends the offer list and text that ends the flight header.
OFFERS_END_MARKER = "complemente sua viagem"
HEADER_END_MARKER = "verificando preços e disponibilidade"

# First-page error rules in priority order: (pattern, error code).
FIRST_PAGE_RULES = (
    (r"as melhores ofertas e promoções", "ERRO DE PAGINA"),
    (r"destinos nacionais mais buscados", "ERRO DE PAGINA"),
    (r"encaminhando para o website soli", "ERRO DE PAGINA"),
    (r"passagens aéreas em promoção\s*\|\s*l", "ERRO DE PAGINA"),
    (r"skyscanner\s+você\s+é\s+uma\s+pessoa\s+ou", "ERRO ANTIBOT"),
)

# Landing-page rules in priority order: (pattern, error code).  A match voids
# the flight header of the capture.
LANDING_PAGE_RULES = (
    (r"passagens aéreas.*hotéis.*aluguel de carros", "ErroPaginaInicial"),
    (r"pacotes de viagens", "ErroPaginaDecolar"),
)

# Token patterns (CLOCK is embedded in larger patterns, so it carries no
# flags of its own).  (?U) makes \d, \s and \w Unicode-aware; (?d) makes LF the
# only line terminator, so '.' stops at LF and nowhere else.
SEARCH_STAMP = r"(?U)(\d{2}/\d{2}/\d{4},\s*\d{2}:\d{2})"
PRICE = r"(?U)R\$\s*([\d\s.,]+)"
CLOCK = r"(?<!\w)\d{2}:\d{2}(?!\w)"
# Only the first 'ida' between two digits is tried: a later one leads to the same day, and long
# pages without digits would otherwise be read again for each.
FLIGHT_DATE = r"(?U)(?:^|\d)(?>[^\d]*?ida)[^\d]*+(\d{1,2})\s+de\s+([a-zç]+)\.?\s+de\s+(\d{4})"
DIRECT = r"(?U)(?<!\w)direto(?!\w)"
CONNECTIONS = r"(?U)(\d+)\s*escalas?"
STOPS = r"(?U)(\d+)\s*paradas?"


@dataclass(frozen=True)
class Rules:
    """Vocabulary and patterns that drive capture parsing and publication."""

    vendors: tuple[str, ...] = VENDORS
    airlines: tuple[str, ...] = AIRLINES
    published_routes: tuple[str, ...] = PUBLISHED_ROUTES
    months: tuple[str, ...] = MONTHS
    offers_end_marker: str = OFFERS_END_MARKER
    header_end_marker: str = HEADER_END_MARKER
    first_page_rules: tuple[tuple[str, str], ...] = FIRST_PAGE_RULES
    landing_page_rules: tuple[tuple[str, str], ...] = LANDING_PAGE_RULES
    excluded_vendors: tuple[str, ...] = ("skyscanner",)
    search_stamp: str = SEARCH_STAMP
    price: str = PRICE
    clock: str = CLOCK
    flight_date: str = FLIGHT_DATE
    direct: str = DIRECT
    connections: str = CONNECTIONS
    stops: str = STOPS
    context_radius: int = 25
    stops_window: int = 200
    search_stamp_lines: int = 10
    glue_digits: bool = True


DEFAULT_RULES = Rules()
