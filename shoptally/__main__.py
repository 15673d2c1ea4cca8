from shoptally.cli import main

main()
