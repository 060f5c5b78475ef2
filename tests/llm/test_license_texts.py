"""Sentences of licence texts, as they stand there, and the licence that each one tells."""

import pytest

from sceneflow.llm import license_scan

SENTENCES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "bsd-3-clause": "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "apache-1.1": "The end-user documentation included with the redistribution, if any, must include the following acknowledgment: \"This product includes software developed by the Apache Software Foundation\"",
    "apache-2.0": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
    "gpl-2.0": "The licenses for most software are designed to take away your freedom to share and change it.",
    "gpl-3.0": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "agpl-3.0": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    "lgpl-2.1": "This license, the Lesser General Public License, applies to some specially designated software packages--typically libraries",
    "lgpl-3.0": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "cddl-1.0": "The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\").",
    "artistic-1.0": "the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control over the development of the package",
    "artistic-2.0": "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed.",
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-1.0": "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    "cc-by-4.0": "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa-4.0": "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "ofl-1.1": "The goals of the Open Font License (OFL) are to stimulate worldwide development of collaborative font projects",
    "gfdl-1.3": "The purpose of this License is to make a manual, textbook, or other functional and useful document \"free\" in the sense of freedom",
    "postgresql": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that the above copyright notice and this paragraph",
    "psf-2.0": "PSF is making Python available to Licensee on an \"AS IS\" basis.",
    "ncsa": "to deal with the Software without restriction, including without limitation the rights to use, copy, modify",
    "openssl": "Redistributions of any form whatsoever must retain the following acknowledgment: \"This product includes software developed by the OpenSSL Project\"",
    "wtfpl": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed.",
    "json": "The Software shall be used for Good, not Evil.",
    "beerware": "If we meet some day, and you think this stuff is worth it, you can buy me a beer in return.",
    "busl-1.1": "The Licensor hereby grants you the right to copy, modify, create derivative works, redistribute, and make non-production use of the Licensed Work.",
    "sspl-1.0": "you must make the Service Source Code available via network download to everyone at no charge, under the terms of this License.",
    "upl-1.0": "Subject to the condition set forth below, permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data",
}


@pytest.fixture(scope="module")
def ruleset():
    return license_scan.rules()


@pytest.mark.parametrize("label", SENTENCES)
def test_a_sentence_tells_its_licence(ruleset, label):
    _, _, found = license_scan.scan_text(f"Some words.\n * {SENTENCES[label]}\n * More words.".encode(), ruleset)
    sure = {d["label"] for d in found if d["certainty"] == 1}
    assert label in sure and len(sure) == 1
