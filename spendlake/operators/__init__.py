"""DataFrame-to-DataFrame operators: statement classification, profiles,
spending and audit reports, directories, graph, approximate and model
operators, procurement collections and landing bookkeeping."""
