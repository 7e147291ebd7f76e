"""Default phrases and templates for the license scan."""

# Phrases matched as exact word sequences, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and distinctive sentences from public licenses, mapped to their labels.
TEMPLATES = {
    "under the terms of the GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "No part of this publication may be reproduced without the prior written permission of the publisher": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
