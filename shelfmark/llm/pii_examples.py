"""A small labelled table for the personal-data tagger.

All people, addresses and numbers are made up.  ``[kind text]`` marks
personal data; lines without marks hold numbers and signs that are none.
"""

EXAMPLES = """\
Write to [email anna.meyer@example.com] or call [phone +1 (212) 555-0147] today.
Call [phone (212) 555-0147] and ask for room 12.
His number is [phone 212-555-0199] since May.
Reach us at [phone +44 20 7946 0958] before 18:00.
Fax [phone +49 30 901820] or mail [email info@mail3.example.org] please.
Tel. [phone +33 1 70 18 99 00], fax on request.
The office line [phone (646) 555-0112] rings all day.
Please phone [phone (305) 555-0181] or visit us.
My mobile: [phone 415-555-0133]
Try [phone +1 646 555 0123] after 9 am.
Appelez le [phone +33 6 39 98 12 34] avant midi.
Rufen Sie [phone +49 170 5550123] an und warten Sie.
Llame al [phone +34 910 555 012] el lunes.
Contact [email j.doe_77@lists.example.net] for the 2019 report.
Mail [email tom+news@example.co.uk] with 3 copies.
From: [email k.ito.04@mail9.example.com]
Her address is [email mara@example.com], not the old one.
Schreiben Sie an [email b.kurz@post.example.de] bis zum 14. Mai.
The server at [ip 192.0.2.17] answered in 30 ms.
Blocked [ip 198.51.100.4] and [ip 203.0.113.250] last night.
Host [ip 192.0.2.201] is down again.
El equipo [ip 203.0.113.9] no responde.
Login from [ip 198.51.100.77] at 12:45 failed.
Card [card 4111111111111111] expires soon.
He paid with [card 4111 1111 1111 1111] in June.
Charge [card 5500-0000-0000-0004] for 2 nights.
Karte [card 5500000000000004] wurde gesperrt.
La carte [card 4012888888881881] est valide.
The total was 1,250.00 dollars in 2021.
Version 2.4.1 fixes 17 bugs from 3.0.
Section 4.2 lists 1200 items, 35 of them new.
On 2020-05-17 at 10:30 the price rose 3.5%.
The score was 3-2 after 90 minutes.
Between 1914-1918 and 1939-1945 it closed.
Order 778-12 has 4 parts and weighs 2.5 kg.
Pages 120-134 cover the years (1998) and (2004).
A + B = C, and 5 + 7 = 12.
Follow @reader on the site for 10 tips.
Das kostet 19,99 Euro oder 20 Punkte.
Le train de 8h15 part du quai 12.
Chapter 7 (see page 45) is short.
The room was quiet and the light was low.
They walked home and said nothing more.
Il faut lire la suite du texte.
Die Tage werden kürzer und kälter.
La casa está cerca del mar.
"""
