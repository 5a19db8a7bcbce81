"""Phrase templates for PII values and hard negatives in English, German, French and Spanish.

These are used only to generate training examples, not as detection rules. Alternatives are separated by ``|``, and
``{}`` is the placeholder for a value. Topics other than the four PII kinds are non-PII.
"""

from typing import NamedTuple


class PhraseTemplates(NamedTuple):
    """Templates for one language. All ``labels`` fit all ``frames``, so frame words carry no signal about the topic."""

    frames: str
    labels: dict[str, str]
    phrases: dict[str, str]


ENGLISH = PhraseTemplates(
    """{label}: {} | {label} {} | {label} - {} | {label} no. {} | {label} # {} | My {label} is {}. | Her {label} was {}
    | Our new {label} is {}, so please make a note of it. | The {label} ({}) has not changed.
    | Use {label} {} from now on. | They gave me {label} {} at the desk. | Is your {label} still {}?
    | The {label} you have for us is {} and it works. | His {label} number is {} or so I am told.
    | You can find it under {label} {} if you need to. | {label} of the firm: {}""",
    {
        "phone": """phone | telephone | tel. | ph. | mobile | mob. | cell | cellphone | landline | fax | hotline
            | helpline | direct line | switchboard | WhatsApp | contact | toll-free | freephone | voicemail | reception
            | office""",
        "email": "email | e-mail | email address | mail | inbox | mailbox | contact | correspondence | maintainer",
        "ip": "IP | IP address | host | server | client | gateway | router | resolver | proxy | peer",
        "card": "card | credit card | debit card | Visa | Mastercard | Amex | payment",
        "code": """order | invoice | serial | S/N | reference | ref. | tracking | ticket | ID | identifier | account
            | part | model | SKU | ISBN | ISSN | EAN | UPC | barcode | patent | case | policy | booking | confirmation
            | code | transaction | batch | lot | item | catalogue | licence | license | registration | docket | permit
            | postcode | ZIP | build | version | release | timestamp | checksum | hash | seed | job | error | VAT | tax
            | DOI | PMID | receipt | voucher | coupon | claim | shipment | product | file | contract | membership
            | routing | IBAN | record | session | request | issue | bug | commit | article | certificate | charity
            | company | lottery""",
        "amount": """total | sum | price | cost | balance | population | distance | size | budget | revenue | score
            | value""",
        "moment": "date | deadline | period | season | opening hours | time | year | birthday | expiry | duration",
        "place": "website | site | homepage | domain | blog | document | script | module | repository | store",
    },
    {
        "phone": """Call me on {} after six. | You can reach her at {}. | Ring {} to get a table.
            | Please dial {} and ask for Sam. | Text {} for details. | Give us a call at {}
            | She phoned from {} last night. | Send an SMS to {} | Learn more by calling {}. | I called {} twice.
            | He can be reached on {} | Speak to an adviser on {} today. | Just call {} | Talk to our team: {}
            | Who keeps ringing from {}? | {} (mobile) | {} (home) | {} ext. 12 | T: {} | M: {} | Customer service {}
            | Enquiries {} | Try dialling {} | Leave a message at {}""",
        "email": """Write to {} with any questions. | Reply to {} | Send your application to {}. | Email me at {}
            | From: {} | Please report problems to {} | Get in touch via {} | Comments are welcome: {} | Author: {}""",
        "ip": """Logged in from {} | Traffic to {} was dropped. | It resolves to {} | ping {}
            | Connection from {} closed""",
        "card": "Paid with {} | Bill {} for the rest. | {} exp. 04/29",
        "amount": """It cost {} dollars. | About {} people live there. | The file has {} bytes.
            | They flew {} km in all. | We sold {} units. | It was seen {} times. | The result equals {} | ${} | £{}
            | {} USD | {} EUR | x = {} | It grew to {} users. | That is roughly {} tonnes. | They counted over {} votes.
            | It is worth {} pounds. | {} visitors came. | It covers {} square miles. | {} views | approximately {}
            | {} ms | {} inhabitants""",
        "moment": """Posted on {} | It ran from {} without a break. | Updated {} by the editor. | Born {} in Leeds.
            | We are open {} daily. | Valid until {}. | It began at {} sharp. | Published {} | Copyright {}
            | since {}""",
        "place": """Visit {} for more. | Read {} | Follow {} and share. | It is {} now. | See {} | You can buy {}. | {}
            | Contact {} today. | Take a {} first. | Reach {} any time. | He {} as a designer. | Learn {}
            | Download {}""",
    },
)
GERMAN = PhraseTemplates(
    """{label}: {} | {label} {} | {label} Nr. {} | Meine {label} ist {}. | Ihre {label} lautet {}
    | Bitte geben Sie uns die {label} {} an. | Sie finden es unter {label} {} wieder.
    | Die neue {label} ({}) gilt ab Mai.""",
    {
        "phone": """Telefon | Tel. | Telefonnummer | Rufnummer | Handy | Handynummer | Mobil | Festnetz | Durchwahl
            | Telefax | Fon""",
        "email": "E-Mail | Mail | Mailadresse | Kontakt | Postfach",
        "ip": "IP-Adresse | Rechner | Server",
        "card": "Karte | Kreditkarte | Kartennummer",
        "code": """Bestellnummer | Rechnung | Auftrag | Seriennummer | Aktenzeichen | Konto | Kontonummer | BLZ
            | Artikelnummer | Sendungsnummer | Steuernummer | Kundennummer | Vertrag | Vorgang | Kennung | Version
            | Matrikelnummer""",
        "amount": "Summe | Betrag | Preis | Umsatz | Fläche | Anzahl",
        "moment": "Datum | Frist | Zeitraum | Uhrzeit | Stand",
    },
    {
        "phone": """Rufen Sie uns unter {} an. | Sie erreichen mich unter {}. | Wir sind unter {} erreichbar.
            | Ruf {} an! | Ein Anruf unter {} genügt. | Wählen Sie die {}. | Bitte um Rückruf unter {}
            | Auskunft unter {}""",
        "email": "Schreiben Sie an {} | Fragen bitte an {} schicken. | Anmeldung per Nachricht an {}",
        "amount": """Es kostet {} Euro. | Dort leben {} Menschen. | rund {} Stück | {} € | etwa {} Besucher
            | insgesamt {}""",
        "moment": "Geboren am {} in Bonn. | Gültig bis {} | von {} Uhr | Erschienen {} | seit dem {}",
    },
)
FRENCH = PhraseTemplates(
    """{label} : {} | {label} {} | {label} n° {} | Mon {label} est le {}. | Votre numéro de {label} est {}
    | Merci de nous indiquer le {label} {} au guichet. | Le nouveau {label} ({}) est valable pour vous.""",
    {
        "phone": "téléphone | tél. | portable | mobile | fixe | télécopie | standard | ligne directe | accueil | GSM",
        "email": "courriel | e-mail | mél | messagerie | contact",
        "ip": "adresse IP | serveur | hôte",
        "card": "carte | carte bancaire | CB",
        "code": """commande | facture | série | référence | réf. | dossier | compte | colis | suivi | SIREN | SIRET
            | contrat | identifiant | article | lot | version | brevet | client""",
        "amount": "total | montant | prix | solde | capital | superficie",
        "moment": "date | délai | période | horaire",
    },
    {
        "phone": """Appelez-nous au {}. | Vous pouvez me joindre au {} | Composez le {} pour un rendez-vous.
            | Contactez le {} | Renseignements au {} | Un appel du {} | Elle est joignable au {} le soir.
            | Téléphonez au {}""",
        "email": "Écrivez à {} | Envoyez votre candidature à {}. | Répondre à {}",
        "amount": """Cela coûte {} euros. | La ville compte {} habitants. | environ {} personnes | {} €
            | près de {} tonnes""",
        "moment": "Né le {} à Lyon. | Publié le {} | Ouvert de {} | Valable jusqu'au {} | depuis le {}",
    },
)
SPANISH = PhraseTemplates(
    """{label}: {} | {label} {} | {label} nº {} | Mi {label} es {}. | Su número de {label} es el {}
    | Por favor indique el {label} {} al llegar. | Nuestro nuevo {label} ({}) ya funciona para todos.""",
    {
        "phone": "teléfono | tel. | tfno. | tlf. | telf. | móvil | celular | cel. | fijo | centralita | fax",
        "email": "correo | correo electrónico | e-mail | buzón | contacto",
        "ip": "dirección IP | servidor | equipo",
        "card": "tarjeta | tarjeta de crédito",
        "code": """pedido | factura | serie | referencia | expediente | cuenta | envío | seguimiento | contrato | póliza
            | código | artículo | lote | versión | registro | localizador | matrícula""",
        "amount": "total | importe | precio | saldo | presupuesto | población",
        "moment": "fecha | plazo | periodo | horario",
    },
    {
        "phone": """Llámenos al {}. | Puede llamar al {} | Llama al {} hoy. | Marque el {} y espere. | Llame al {}
            | Contacte con nosotros en el {} | Una llamada del {} | Reservas en el {} | Atención al cliente {}""",
        "email": "Escriba a {} | Envíe su solicitud a {}. | Responder a {}",
        "amount": "Cuesta {} euros. | Viven allí {} personas. | unos {} pesos | {} € | más de {} visitantes",
        "moment": "Nació el {} en Lima. | Actualizado el {} | Abierto de {} | Válido hasta el {} | desde el {}",
    },
)
# English has the most templates, so it is sampled twice as often.
LANGUAGES = (ENGLISH, ENGLISH, GERMAN, FRENCH, SPANISH)
