"""Digests of the canonical full texts of common licences, with the variants in use.

They are made by ``licences.whole_digest(licences.canonical(text))`` and change with it.
"""

LICENCE_DIGESTS = {
    "Apache-2.0": (
        "020bb6034c74005fcbcdddb55a837907403eb8f107e058836cb40262f547ed4a",
        "0be25ae8b112b6c47bf696a745855eebba678079747ad8bbf877d928555027f1",
        "9446b99128ec9c3946adbb681853599f3a5f01a69d6c0762a9d0ab699868d801",
        "adf220ee02537f83220e088f4488ca0e7557d614fac1cc48967b41d13911d6e0",
        "bb531182159142b308d308fe34391e6848d93f2a2ed991087b686ec75f9dbb1d",
        "c46dfd45ed4a19fe4a99eaed08590a0c093e3a0b73c293ece466f468b902aff3",
        "d2342400aa9ae5a9e89560229546245dc5dbf61febb283af27b785b8eb5e6300",
    ),
    "BSD-2-Clause": (
        "032f33a9fad178d38ba062bc5f6e47fde5eb48f13d4c8895fe1360e806c83a69",
        "1a346ec500e0e2a3b0635130743cb752397c1ab0a453dea1a45bea5bc6eaa44a",
        "6091119410d6d441128c7514a97969723030816ec99a6b3939b6c4dfbe349d7e",
        "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2",
        "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74",
        "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30",
        "c5cb44b340dfa97436d18371e401686dddf3451388afa1a24c0e410cd7a38b24",
        "e36c57c376f1fac8945922863988e22c5e7460394aeb78fafeceef531dac4870",
    ),
    "BSD-3-Clause": (
        "44593277f32002578dc7b7dd9fb2c040ad1bb03d3f3e9a990822e02c07b16ea1",
        "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa",
        "5a6e7ec0b1ac1e224277a8a6d5cd7691ea38298b0308b87a7a2e539d020ed1e0",
        "7914e7c3dbf9319efbc613c196f8c32bdbd47ff3f31638c112b922f4d805028f",
        "97172a85cde00aeff5c70e8041ae22907067805a2e7012663d77d0748f6dd43c",
        "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2",
        "c13e304b0c8e94bfde724f81330155fe9e06b9161979ee82d1ed9600e3568b1e",
        "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15",
        "e8915c8886dab830cc83aff7ccd3b0f523d245351c77027a6f5d0dd8d25b9f56",
        "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af",
    ),
    "CC0-1.0": (
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ),
    "GPL-1.0": (
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
    ),
    "GPL-2.0": (
        "42a2063beecb82de51a227e52a22e4acf4fa0d052827262e6bb57835e02e10e9",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
    ),
    "GPL-3.0": (
        "0d3bfcceda6470dcd13089cae938e4e0251be32d7ab34ca76aea6195a56230bf",
        "9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
    ),
    "ISC": (
        "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
        "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1",
        "280d76b420aeff51730e96577a2466120c91213f03dd50d60107078c498c5b29",
        "2b614fb2c18253fb7c1d5d24276593e12d81b854b5e79442a26885adc7ddc0c0",
        "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db",
        "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee",
    ),
    "LGPL-2.0": (
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
    ),
    "LGPL-2.1": (
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
    ),
    "LGPL-3.0": (
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    "MIT": (
        "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c",
        "0d23c5f37e62d6c4f181e46d136a67c97cb911d36c0fc307e30620e06c042128",
        "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164",
        "3b5fb3ad1c8ac1d40e9d93f07d4f2557aeedbf08ff9a23c93d84218a980c71c1",
        "417ff94d06a883f358ae1c71a09c2d20b3fd3341c2ef438f6dd89820bb3517ec",
        "6733127d88b7d3bd59c42da120690dbdff1e658acf3fa3e2448092079ad6999a",
        "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f",
        "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127",
    ),
    "MPL-1.1": (
        "f77c59051c0127d677dcce7ba0d4733294974749a7b4155250912498d92767d6",
    ),
    "MPL-2.0": (
        "9e79a7d513376f6fa1500e4df4f6276c6e7e61c5c3e28dcdb1acee24033acc56",
    ),
    "Unlicense": (
        "7a4d92cdb11d254973a073803be1148a5402f1b2ca67808cdb3ef78b596102cd",
    ),
}
