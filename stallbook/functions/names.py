"""Display names for states and product categories in reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.columns import CATEGORY, CATEGORY_ENGLISH

# Brazil's 27 federative units by code, with the unaccented names that the sales map uses.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapa",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Para",
    "PB": "Paraiba",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "PR": "Parana",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondonia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "Sao Paulo",
    "TO": "Tocantins",
}

# Placeholder name that flags an unmapped state code for review.
UNMAPPED_STATE = "CHK"

# Display names for the two category codes missing from the translation table.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "kitchen portals and food preparators",
}


def map_codes(mapping: Mapping[str, str | float], code_col: str) -> Column:
    """Look up ``code_col`` in ``mapping``, returning null for unmapped codes."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup, F.col(code_col))


def state_name(code_col: str) -> Column:
    """Return the state name for ``code_col``, or 'CHK' for unknown and null codes."""
    return F.coalesce(map_codes(STATE_NAMES, code_col), F.lit(UNMAPPED_STATE))


def category_display_name() -> Column:
    """Return the category name for sales reports: the override if any, else the translation."""
    return F.coalesce(map_codes(CATEGORY_OVERRIDES, CATEGORY), CATEGORY_ENGLISH)
