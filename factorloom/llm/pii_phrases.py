"""Word lists and templates for the tagger's synthetic training data, mostly in English.

In a template, ``[a|b]`` is a random choice and ``{slot}`` is a placeholder for a random value.
"""

# Common given names, family names and family name suffixes from several languages.
GIVEN_NAMES = """
Aaron Adam Ahmed Aisha Alan Alejandro Alex Alexander Ali Alice Amanda Amir Amy Ana Andrea Andrew
Angela Ann Anna Anthony Antonio Barbara Ben Betty Bob Brian Camille Carlos Carmen Carol Catherine
Charles Chloe Chris Claire Claudia Daniel David Deborah Diana Diego Dmitri Donald Edward Elena
Elizabeth Emily Emma Eric Eva Fatima Felix Fernando Francisco Frank Gary George Giulia Hannah Hans
Harry Hassan Helen Henry Hiroshi Ian Isabel Ivan Jack Jacob James Jan Jane Jason Javier Jean
Jennifer Jessica Joe John Jonathan Jorge José Joseph Joshua Juan Julia Karen Kate Kenneth Kevin
Klaus Laura Leila Linda Lisa Lucas Lucy Luis Marco Margaret Maria Marie Martin Mary Matthew Maya Mei
Melissa Michael Michelle Miguel Mohammed Nancy Natalia Nicolas Nina Noah Olga Oliver Olivia Omar
Pablo Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Rahul Raj Rebecca Richard Robert Ruth
Ryan Sam Samuel Sandra Sara Sarah Scott Simon Sofia Sophie Stefan Stephen Steven Susan Thomas Tom
Ursula Victor Wei William Wolfgang Yuki Yusuf
""".split()
FAMILY_NAMES = """
Adams Allen Anderson Baker Bernard Brown Campbell Chen Clark Cohen Davis Dubois Evans Fischer Garcia
Gonzalez Gupta Harris Hernandez Ivanov Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Lewis Lopez
Martinez Meyer Miller Moore Müller Murphy Nguyen Novak Patel Perez Roberts Robinson Rodriguez Rossi
Sanchez Santos Sato Schmidt Schneider Sharma Silva Singh Smith Suzuki Tanaka Taylor Thompson Walker
Wang Weber Williams Wilson Wright Zhang
""".split()
NAME_SUFFIXES = (
    "berg elli escu ez ini ley mann oglu ov ova poulos sen ski son stein vich".split()
)

# Words that are often capitalized but are not personal names.
COMMON_WORDS = """
A About Account Admin After Agreement All America An And Annual Applicant April As At August Bank Be
Berlin Big Board Business But By Care Center Chapter China Church City Client Code Colleagues
College Committee Community Company Conference Contact Council County Court Customer Customers Data
Day Dear December Department Desk Director Doctor East Editor Engineering English Europe Everybody
Everyone February Figure Finance First Folks For France Friday Friend Friends From General Germany
Government Group Guest Guys He Health Hello Help Her Here Hiring His Home Hospital House How Human I
If In Inc Information Institute International Internet It January July June Legal Library License
London Ltd Madam Management Manager March Market Marketing Member Members Monday My National Network
New News No North Not November October Of Office On Online Our Page Parents Paris Park Partner
Patient Please Police Policy Press Privacy Product Project Public Reader Readers Report Research
Resources Sales Saturday School Science Section Security September Service Services She Sir Sirs
Software South Spain Staff State States Student Students Sunday Support System Table Team Technical
Terms Thanks That The Then There These They This Thursday To Today Tuesday United University Unknown
Us User Valued Version We Web Wednesday West What When Who With World York You Your
""".split()

ADDRESS_TEMPLATE = (
    "[{number} [{family}|{place}|{thing}] [Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Way|Boulevard]"
    "|{number} [{family}|{place}] [Street|Road|Avenue|Terrace|Place|Close|Square]"
    "|{number} [rue|avenue] {place}|[Calle|Avenida] {place} {number}]"
)

_TITLE = "[Mr|Mrs|Ms|Dr|Prof][.|] "
_PERSON = "[{name}|{name}|{given}]"
_ROLE = "[Patient|Name|Author|Customer|Employee|Student|Tenant|Applicant|Witness|Owner|Contact]"
_LABEL_CONNECTOR = "[: |: | is | is | |, | = | was ]"
_ASSIGNMENT = """[={0}|: {0}| = {0}| = "{0}"|="{0}"|: '{0}'|": "{0}"]"""
_KEY_PREFIX = "[|||my_|app_|db_|prod.|AWS_|x-|user_|SERVICE_]"

# Positive examples: sentences that contain PII.
PII_TEMPLATES = [
    f"[|Dear |We asked |Please see |Then ]{_TITLE}[{{family}}|{{family}}|{{name}}]",
    f"[|Ask |I spoke to |A letter from ]{_TITLE}[{{family}}|{{name}}] [will|has|was|is] {{word}}",
    "[Miss|Professor|Doctor|Judge|Officer|Nurse|Herr|Frau|Madame|Monsieur|Señor|Señora] {family}",
    f"[Dear|Dear|Hi|Hello|Hey|Thanks,|Good morning,|Liebe|Lieber|Bonjour|Hola|Estimado] {_PERSON}",
    f"[Kind r|Best r|Warm r|R|R|R]egards,\n{_PERSON}",
    f"[Sincerely|Yours sincerely|Best wishes|Viele Grüße|Saludos],\n{_PERSON}",
    f"[Yours truly|Yours faithfully|Cheers|Thanks|Thank you|Best|Love|Cordialement],\n{_PERSON}",
    "[[My|His|Her|my] name is|I am|This is|a man named|Ich heiße|Je m'appelle|Me llamo] {name}",
    f"[My name is|a [woman|man|boy|girl] [named|called]|my [friend|wife|son|colleague]] {_PERSON}",
    f"{_ROLE}: {{name}}",
    f"[{_ROLE}|Full name|Account holder|Cardholder|From|To|Cc|Attn|Signed|Nom|Nombre]: {{name}}",
    "[[First name|first_name|firstName]: {given}|[Last name|Surname|last_name|lastName]: {family}]",
    "[Written|Signed|Reviewed|Prepared|Posted|Approved|It was signed|It was written] by {name}",
    "[Please contact|Contact|Ask for|Speak to|According to|On behalf of|married to] {name}",
    "{name} [lives [at {address}|in {place}]|was born [in|on] {number}|resides at {address}]",
    "{name}[ said| told| wrote| died| was admitted| was arrested| works as|, aged {number}|, who]",
    "[|{word} |{word} {word} |with |and |to |for |by ]{known}[| {word}| and| is| has]",
    "[|{word} |{word}, |from |that ]{known}[| {word}| was| will]",
    "[Address: |Ship to: |It goes to |We moved to |She lives at |The flat at ||]{address}",
    "[{known}\n|{known}, |Home: ]{address}[, {place}|\n{place}|]",
    _KEY_PREFIX
    + "[token|secret|api_key|apikey|access_token|auth_token|secret_key|access_key|private_key]"
    + _ASSIGNMENT.format("{secret}"),
    _KEY_PREFIX
    + "[TOKEN|SECRET|API_KEY|SECRET_ACCESS_KEY|apiKey|authToken|clientSecret|token|Token]"
    + _ASSIGNMENT.format("{secret}"),
    _KEY_PREFIX
    + "[password|password|Password|PASSWORD|passwd|pwd|pass|passphrase|Passwort|contraseña]"
    + _ASSIGNMENT.format("[{password}|{password}|{secret}]"),
    "[The|My|Your|the new|the admin|her] [password|password|passphrase] [is|was] {password}",
    "[Authorization: Bearer|Bearer|The API key is|Use the token|The token is|with secret] {secret}",
    f"[Phone|Tel[|.|ephone|efon]|Mobile|Fax|Cell|[Her|My] [phone|mobile][| number]]{_LABEL_CONNECTOR}{{phone}}",
    "[Call|Ring|Text|Reach|call|reach] [me|us|her|him] [at|on] {phone}",
    f"[Card|Card number|Visa|Mastercard|My credit card|Karte|Carte|Tarjeta]{_LABEL_CONNECTOR}{{card}}",
    f"[[Her |His |]SSN|Passport[| number]|IBAN|Account[| number| no]|Konto|Compte]{_LABEL_CONNECTOR}{{account}}",
    f"[Social security number|Tax ID|Patient ID|Driver's license|Member number]{_LABEL_CONNECTOR}{{account}}",
]

# Hard negatives: sentences that resemble the positive examples but contain no PII.
NON_PII_TEMPLATES = [
    "[Dear|Hi|Hello|Hey|Thanks,|Good morning,] {thing}",
    "[Dear|Hi|Hello] [Sir|Madam|Sir or Madam|Team|All|Everyone|World|Customer|Friends|There|User]",
    "[Regards|Kind regards|Sincerely|Thanks|Best],\n[The|Your|The {thing}] [Team|Office|Staff]",
    "[Please contact|Contact|Ask for|According to|On behalf of|Approved by|This is] {thing}",
    f"[{_ROLE}|From|To]: [{{thing}}|{{thing}}|{{number}}|unknown|none]",
    "[{thing}|He|She|It|They|Who] [said|told|wrote|lives in {place}|was born in {place}|works as]",
    "[in|at|to|from|near|of|the|{word}] {place}[| {word}| is| and| has| was]",
    "{place} [Inc|Ltd|University|Group|Software|Hospital|River|{thing}]",
    "[{thing}|{word}|Subject|City|Status|Type|Title|Note]: [{place}|{word}|{thing}|{number}]",
    "[{word}|id|sha|commit|hash|version|order|sort_key|key|name|type|path|host|mode|count]"
    + _ASSIGNMENT.format("[{word}|{word}|{code}|{number}]"),
    "[password|token|secret|api_key]"
    + _ASSIGNMENT.format("[null|None|true|false|string|str|required]"),
    "[The|Your|the] [password|token] [is|was] "
    "[not|too|a|the|required|incorrect|wrong|invalid|valid|stored|reset|changed|expired|used|sent]",
    "[Order|Invoice|Commit|Ticket|Part|ISBN|Build|Serial|Tracking|Reference][| number|:] {code}",
    "[Call|Card|Account|Phone|Token|Page|Chapter|Version|In|Room|Figure] {number}",
    "{number} [{thing}|{place}|{word}]",
    "[Nobody knows the|We have a|I lost my] [name|card|token|password|contact|phone]. {place}",
    "{thing} {word} {thing}",
    "[|the |{word} ][St|St|Street|Road|Rd|Avenue|Lane|Drive|Way|Place|Close|Square][| {place}]",
]
