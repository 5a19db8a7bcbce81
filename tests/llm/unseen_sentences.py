"""Held-out sentences, never used to train the span classifier. All names and numbers are synthetic.

PII is annotated as ``«kind value»``. None of it is in a standard format, and many of the phone numbers
use national formats that the training data does not cover.
"""

import re

ANNOTATED_SENTENCES = """
mobile «phone 07700 900123»
If the parcel is late, phone the depot on «phone 0161 496 0123» and they will trace it.
Our Zurich desk answers on «phone 044 555 18 00» from eight.
The Sydney showroom, «phone (02) 5550 1234», is shut on Sundays.
Left a message for Priya on «phone 098765 43210» but heard nothing back.
Lost dog! Anyone who has seen him should call «phone 0491 570 156».
Tokyo branch TEL «phone 03-5555-0147» FAX «phone 03-5555-0148»
WhatsApp us on «phone (11) 95555-0178» for a quote.
Bel «phone 06-55501234» voor meer informatie.
Night pharmacy: «phone 01632 960 555»
He scribbled «phone 415-555-2671» on a napkin and left.
Nobody picked up when I dialled «phone 5550199» yesterday.
Hong Kong office, telephone «phone 2555 0134».
Trouble with invoice 20931877? Ring accounts on «phone 0113 496 0990».
For the night porter call «phone 020 7946 0321» 24 hours a day.
cell# «phone 3125550188»
Die Praxis ist unter «phone 0221/555 01 23» zu erreichen.
Rückfragen bitte telefonisch an «phone 089 5550-1234».
Frau Vogel, Handy «phone 01715550123», hat den Schlüssel.
Wiener Büro: «phone 01 555 01 23-45»
Notdienst «phone (0 30) 55 50 12 34» rund um die Uhr
Pour réserver, appelez vite le «phone 0470/55.01.23».
Le cabinet reste joignable au «phone 04 65 71 55 01» tout l'été.
Portable de Léa : «phone 0639985501»
Bureau de Montréal, tél. «phone 514 555-0163»
Para pedir cita llame al «phone 915 550 123» por la mañana.
Mi celular es «phone 55 5501 2345», escríbeme luego.
Urgencias veterinarias, tfno. «phone 955501234».
Oficina de Buenos Aires: «phone (011) 4555-0123»
Send the slides to «email maria.lopez [at] uni-example [dot] edu» before Friday.
Patches go to «email devnull(at)lists.example.org» as plain text.
You can find me under «email tom_b at example dot net» these days.
Press enquiries: «email press {at} example {dot} co {dot} uk»
Drop a line to «email j.doe42 at example.com» if it breaks.
My inbox is «email kim @ example.io», no spam please.
Bewerbungen an «email personal (at) beispiel (punkt) de» senden.
Écrivez-moi à «email claire.martin arobase exemple point fr» ce soir.
Mi correo es «email pablo arroba ejemplo punto es», gracias.
«email ALICE AT EXAMPLE DOT ORG» maintains this page.
The dropper fetched its payload from «ip 203[.]0[.]113[.]45» twice.
Block «ip 198.51.100[.]7» at the edge.
Beacon seen at «ip 192(.)0(.)2(.)200» overnight.
Her laptop came up as «ip fe80::1ff:fe23:4567:890a» on the guest network.
Accepted password for root from «ip 2001:0db8:85a3:0000:0000:8a2e:0370:7334» port 22
Der Anschluss hatte die Adresse «ip 2001:db8:0:7::2» bekommen.
La conexión vino de «ip 2001:DB8:AC10:FE01::1» anoche.
Charge it to «card 4111.1111.1111.1111» please.
Row 17 «card 5500 0000 0000 0004» 12 27
Carte bleue «card 3782.822463.10005» refusée.
Contact us at example.com for more.
The full report is available at example.org today.
She works at Acme.com as an engineer.
Have a look at setup.py before you start.
We met at noon. Later we walked home.
The error is thrown at java.lang.Thread.run every time.
Prices start at 4.99 this week.
Find out more at www.example.net or in store.
Your order 4471029385 has shipped.
Use booking code 551-204-9917 at the gate.
The parcel's tracking number is 9400 1000 0000 now.
ISBN 0-306-40615-2 is out of print.
See ISSN 0317-8471 for back issues.
The census counted 331 449 281 residents.
It sold for $1 250 000 at auction.
Revenue rose to 2.450.000 euros last year.
The war lasted from 1939-1945 and changed everything.
Last edited on 07.11.2023 by a volunteer.
The deadline moved to 03/04/2025 after all.
Logged at 2024-03-15 09:41 by the cron job.
The epoch time was 1710495660 when it failed.
Open weekdays 0900-1730 except holidays.
Pi is roughly 3.14159265 in most calculators.
The cabin lies at 46.8523091, -121.7603229 on the map.
Mail it to Springfield, IL 62704-1234 by June.
The winning numbers were 04 11 23 35 42 on Saturday's lottery draw.
Upgrade to 10.0.19045.3803 to get the fix.
US patent 7654321 covers the hinge.
Call support and quote ticket 88213406 when asked.
The crash is in std::vector and abc::def alike.
Cut the clip at 01:23:45:12 exactly.
The adapter's MAC is 00:1A:2B:3C:4D:5E today.
Mix them 1:2:4 by weight.
Commit 3f9a1234567890bc broke the build.
https://example.com/posts/2025550143/comments
Gift voucher 1234 5678 9012 3456 expired.
Fibonacci goes 13 21 34 55 89 144 and so on.
Ihre Rechnungsnummer lautet 2023-0456789.
Die Stadt hat 3.677.472 Einwohner.
Geöffnet vom 01.06.2024 - 30.09.2024 täglich.
Bitte überweisen Sie auf Konto 0532013000 bis Freitag.
IBAN DE89 3704 0044 0532 0130 00
Le budget atteint 12 500 000 € cette année.
SIRET 732 829 320 00075, société anonyme.
Votre commande n° 0612398754 est en route.
El municipio tiene 912 345 habitantes.
Número de expediente 612345678, pendiente de revisión.
Publicado el 09-12-2021 en el boletín.
Gas leak? The engineer's emergency line is «phone 0808 157 0192» at any hour.
Dana Whitfield, Realtor, «phone 608.555.0117», licensed in Wisconsin
To cancel, telephone «phone 028 9018 0456» before noon.
Auckland clinic ph «phone 09 555 0134»
My sister's new mobile is «phone 07700900461» if you want it.
The taxi firm («phone 0141 496 0777») turned up early.
Please text «phone 917 555 0142» once you are outside.
Dublin depot «phone (01) 555 0198» closes at four.
Stockholm: «phone 08-555 012 34»
Singapore hotline «phone 6555 0172»
Terminvereinbarung: Telefon «phone 040 / 555 01 99»
Bei Störungen rufen Sie die «phone 0800 5550177» an.
Hausmeister Krüger «phone 0152 5550 1866»
Contactez Mme Roux au «phone 02.61.91.55.01» avant jeudi.
Genève, téléphone «phone 022 555 01 44»
Información y reservas: «phone 93 555 01 27»
Llámame al «phone 655501298» cuando llegues.
CVs should reach «email hiring [at] example-labs [dot] dev» by May.
Ping me: «email r2d2(at)example(dot)se»
Rückmeldungen gern an «email lena.hof[at]beispiel.at» richten.
Scans kept arriving from «ip 198[.]51[.]100[.]23» all week.
The new AAAA record points to «ip 2001:db8:4860::8888» now.
The slip read «card 6011.0009.9013.9424» in pencil.
Tickets are on sale at example.com from Monday.
I studied at Example.edu for two years.
Execution stopped at main.go with a panic.
The laptop's serial is 5021877346, under the battery.
Quote claim 4409-1187-22 on every letter.
Light travels 299 792 458 metres each second.
The video has 12873456 views so far.
They owe us 1.204.300 kroner in fees.
The 2019-2020 season was cut short.
Minutes of the meeting of 14/02/2022 were approved.
Pages 1123-1187 cover the method.
Shifts run 06.00-14.00 on weekdays.
The p-value came out as 0.00047219 after correction.
Chrome 120.0.6099.129 fixed it.
Flight BA0249 leaves at 21:55:00 tonight.
Die Sendung mit der Auftragsnummer 7730124598 kommt morgen.
Der Umsatz stieg auf 48 300 000 Euro.
La facture 2024-000187 reste impayée.
Se vendieron 1.350.200 entradas.
Su localizador es 771204583.
"""


def load_held_out_sentences() -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Return each sentence with its annotations stripped, along with its ``(kind, start, end)`` spans."""
    sentences = []
    for line in ANNOTATED_SENTENCES.strip().splitlines():
        text, *parts = re.split(r"«(\w+) (.*?)»", line)
        spans = set()
        for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.add((kind, len(text), len(text) + len(value)))
            text += value + trailing_text
        sentences.append((text, spans))
    return sentences
