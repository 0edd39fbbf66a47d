"""Lowercase gazetteers (word lists) for PII detection."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara bob camille carlos carmen charles claire daniel david elizabeth
    emily emma francisco hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia
    karen klaus laura linda louis lucas manuel maria marie maría mark mary michael michel monika nathalie olivia
    patricia paul peter petra pierre richard robert sabine sarah sophie stefan susan thomas william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía gonzález
    harris hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lópez martin martínez meyer miller
    moore moreau müller petit pérez robinson rodríguez schmidt schneider schulz smith sánchez taylor thompson
    wagner walker weber white williams wilson""".split()
)

STREET_TYPES = frozenset(
    "avenue ave boulevard blvd court drive lane place rd road square st street way".split()
)

# Common email top-level domains and IBAN country codes.
EMAIL_TLDS = frozenset(
    "at au be ca ch co com de edu es eu fr gov info io it mx net nl org uk us".split()
)
IBAN_COUNTRIES = frozenset(
    "at be ch cz de dk es fi fr gb ie it lu nl no pl pt se".split()
)

# Prefixes of the major card networks, and of private or reserved IP addresses that identify no one publicly.
CARD_PREFIXES = ("2", "30", "34", "35", "36", "37", "4", "5", "60", "62", "64", "65")
LOCAL_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")

# Context words that typically precede each PII type.
CUES = {
    "email": frozenset("contact correo courriel email mail mailto write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset(
        "amex card carte credit debit karte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank compte cuenta iban konto".split()),
    "birth_date": frozenset("birth birthday born dob geboren nacido naissance".split()),
    "address": frozenset(
        "address adresse deliver dirección lives resides ship".split()
    ),
    "name": frozenset(
        "contact dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed".split()
    ),
}

# Context words that suggest the following match is a false positive.
NEGATIVE_CUES = frozenset(
    "build chapter invoice isbn order release section serial sku ticket tracking version".split()
)
