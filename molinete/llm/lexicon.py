"""Word lists for PII detection: context cues and terms that occur within entities."""

HONORIFICS = "Mr Mrs Ms Miss Dr Prof Sr Sra Herr Frau Mme Monsieur Madame".split()
NAME_CUES = "name named signed dear regards sincerely patient attn".split()
PHONE_CUES = (
    "phone tel telephone mobile cell fax call teléfono telefon téléphone".split()
)
BIRTH_CUES = "born birth birthday birthdate dob nacimiento geboren naissance".split()
IDENTITY_CUES = "ssn security taxpayer".split()
PASSPORT_CUES = "passport pasaporte reisepass passeport dni".split()
IMPERSONAL_CUES = "order invoice version isbn ref serial page item build code".split()

GIVEN_NAMES = (
    "Alice Ana Andrea Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David "
    "Diego Elena Elizabeth Emily Emma Felix François George Hannah Hans Isabel Jacques James Jane "
    "Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Karen Karl Klaus Laura Linda "
    "Lisa Lucas Lucía Luis Manuel Maria María Marie Mark Martin Mary Michael Miguel Mohamed "
    "Nicolas Olivia Omar Pablo Patricia Paul Pedro Peter Pierre Priya Richard Robert Sarah Sofía "
    "Sophie Stefan Susan Thomas Wei William"
).split()
STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way Square".split()
)
STREET_PREFIXES = "Calle Avenida Paseo Rue Via".split()
MONTHS = (
    "January February March April May June July August September October November December"
).split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info".split()

# CUE_LISTS holds words that precede an entity; PART_LISTS holds words that occur within one.
CUE_LISTS = (
    HONORIFICS,
    NAME_CUES,
    PHONE_CUES,
    BIRTH_CUES,
    IDENTITY_CUES,
    PASSPORT_CUES,
    IMPERSONAL_CUES,
)
PART_LISTS = (
    GIVEN_NAMES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    MONTHS,
    TOP_LEVEL_DOMAINS,
    ["at"],
    ["dot"],
)
