"""Default study parameters. Every function that uses one accepts an argument to override it."""

STUDY_YEARS = range(2016, 2025)

SEED = 2016

# Maps country-code top-level domains to country names.
COUNTRIES = {
    "au": "Australia",
    "br": "Brazil",
    "ca": "Canada",
    "cn": "China",
    "de": "Germany",
    "es": "Spain",
    "fi": "Finland",
    "fr": "France",
    "in": "India",
    "it": "Italy",
    "jp": "Japan",
    "kr": "South Korea",
    "mx": "Mexico",
    "nl": "Netherlands",
    "no": "Norway",
    "ru": "Russia",
    "se": "Sweden",
    "uk": "United Kingdom",
    "us": "United States",
    "za": "South Africa",
}

# Language codes that mark the start of an entry on a glossary page.
GLOSSARY_CODES = tuple(
    "BG CS DA DE EL ES ET FI FR GA HU IT LT LV MT NL PL PT RO SK SL SV".split()
)

# Number of trailing glossary pages (index and imprint) to skip.
GLOSSARY_SKIP_LAST_PAGES = 3
