"""Hand-written texts with PII annotated as ``«kind:value»``.

All people, places, numbers and credentials in them are made up for the tests.
"""

import re

ANNOTATED_TEXTS = [
    "Hi «name:Tobias», the boiler is leaking again. Could you ring the plumber?\n\nCheers,\n"
    "«name:Ingrid»",
    "Discharge summary\nPatient: «name:Wanjiru Kamau»\nWard: Cardiology\n«name:Kamau» was seen by "
    "Dr. «name:Lindqvist» on Tuesday and may go home.",
    "The parcel for «name:Emily Thornton» was left at «address:48 Juniper Road» by mistake.",
    "Minutes of the Finance Committee. Present: «name:Peter Oyelaran», «name:Susan Achterberg».",
    "«name:Radomir Petrovich», aged 61, told the court that he had never seen the van.",
    "Our neighbour Mrs «name:Featherstone» keeps bees. «name:Featherstone» sells the honey.",
    "export STRIPE_SECRET_KEY=«secret:zz_made_up_4eC39HqLyjWDarj»\nexport REGION=north",
    'config = {"host": "localhost", "port": 5432, "dbPassword": "«secret:marmalade»"}',
    "smtp:\n  user: mailer\n  password: «secret:Tr0ub4dor»\n  timeout: 30",
    "curl -H 'Authorization: Bearer «secret:eyJmYWtlIjoxfQ0made0up0token»' localhost",
    "I reset the router. The wifi password is «secret:purplegiraffe» if you need it.",
    "refresh_token: «secret:77aa01bc9d3e4f5a6b7c8d9e0f1a2b3c»",
    "You can reach me on «phone:07700 900123» after six, or try the office.",
    "Tel. «phone:555 010 0177» Fax: «phone:555 010 0178»",
    "Please charge my Visa «card:4000 1234 5678 9011», which expires in May.",
    "Applicant: «name:Noor El-Sayed»\nPassport number: «account:KL4820193»\nNationality: Dutch",
    "Transfer the deposit to IBAN «account:DE00123456780000000001» before Friday.",
    "Sehr geehrte Frau «name:Obermaier», vielen Dank für Ihre Nachricht.",
    "Bonjour «name:Maëlle», je vis au «address:7 rue Lepic» depuis mars.",
    "Photo by «name:Laura Quintero». Story written by «name:Devraj Malhotra».",
    "From: «name:Kwame Boateng»\nTo: Sales Team\nSubject: Quarterly Numbers",
    "We had dinner with «name:Michael» and «name:Siobhan» in Lisbon last week.",
    "«name:Yevgenia Solovyova» scored twice as Northfield United won the cup.",
    "Send the keys to «name:Anna Kowalczyk», «address:301 Harbour View Drive», Portsmouth.",
    "my name is «name:Olu Adeyemi» and i would like to cancel my order 20931",
    "The tenant, «name:George Papadakis», owes two months of rent.",
    "Dear Hiring Manager, I am writing about the Senior Analyst position at Brightwater Labs.",
    "The Amazon River flows through Brazil and Peru before it reaches the Atlantic Ocean.",
    "Your password is too short. A password must have 12 characters.",
    "def login(user, password=None):\n    token = None\n    return check(user, password)",
    "Merged commit 3f2a9c1d7e5b4a6f8c0d into main. Build 20481 passed on Linux.",
    "Thanks,\nThe Billing Department",
    "On 14 March 2019 the Supreme Court heard 3 appeals. Reuters said that a ruling is due.",
    "Ingredients: flour, sugar, 3 eggs. Method: whisk, then bake for 40 minutes.",
    "Hello Kitty and Mickey Mouse are on sale in aisle 12.",
]


def spans_of(marked: str) -> tuple[str, set[tuple]]:
    """Return the text without annotations and the ``(kind, start, end)`` span of each value."""
    text, spans = "", set()
    for prefix, kind, value in re.findall(r"([^«]*)(?:«(\w+):(.*?)»)?", marked):
        text += prefix + value
        spans |= {(kind, len(text) - len(value), len(text))} if kind else set()
    return text, spans
