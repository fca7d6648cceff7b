from salesgap.cli import main

main()
